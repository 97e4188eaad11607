SELECT c.customer_state, count(*) AS delivered_orders,
  count(*) FILTER (WHERE f.delivery_delay_days > 0) AS late_orders,
  count(*) FILTER (WHERE f.delivery_delay_days > 0) / count(*) AS late_share
FROM fact_order_delivery f JOIN dim_customer c ON f.customer_id = c.customer_id
WHERE f.delivery_delay_days IS NOT NULL GROUP BY c.customer_state
