, person AS (
  SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last, count(*) AS orders, sum(f.total_order_value) AS total_value
  FROM fact_order_delivery f JOIN dim_order o ON o.order_id = f.order_id JOIN dim_customer c ON c.customer_id = f.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL GROUP BY 1
), aged AS (
  SELECT customer_unique_id, date_diff('second', last, (SELECT max(last) FROM person)) // 86400 AS recency_days, orders, total_value FROM person
)
SELECT customer_unique_id, recency_days, orders, total_value,
  1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER (),
  1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER (),
  1 + 5 * (rank() OVER (ORDER BY total_value) - 1) // count(*) OVER ()
FROM aged
