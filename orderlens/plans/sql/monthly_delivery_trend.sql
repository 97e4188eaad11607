SELECT CAST(row_number() OVER (ORDER BY year, month) - 1 AS INTEGER) AS month_index, year, month,
  avg_delivery_days
FROM (SELECT year, month, avg(delivery_days) AS avg_delivery_days FROM delivery_rows GROUP BY year, month)
