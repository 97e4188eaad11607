SELECT d.weekday, count(*) AS items, sum(f.price) AS total_sales
FROM fact_order_items f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.weekday
