SELECT * FROM delivery_rows
