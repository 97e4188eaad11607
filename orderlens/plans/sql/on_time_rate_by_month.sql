SELECT d.year, d.month, count(*) AS delivered_orders,
  count(*) FILTER (WHERE f.delivery_delay_days <= 0) AS on_time_orders,
  count(*) FILTER (WHERE f.delivery_delay_days <= 0) / count(*) AS on_time_share
FROM fact_order_delivery f JOIN dim_date d ON f.date_key = d.date_key
WHERE f.delivery_delay_days IS NOT NULL GROUP BY d.year, d.month
