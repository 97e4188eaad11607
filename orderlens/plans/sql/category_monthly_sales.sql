SELECT d.year, d.month, p.product_category_name, count(*) AS items, sum(f.price) AS total_sales
FROM fact_order_items f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_product p ON f.product_id = p.product_id
GROUP BY d.year, d.month, p.product_category_name
