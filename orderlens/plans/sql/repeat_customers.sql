SELECT c.customer_unique_id, count(*) AS orders, sum(f.total_order_value) AS total_value
FROM fact_order_delivery f JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.customer_unique_id HAVING count(*) >= 2
