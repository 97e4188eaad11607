, complete AS (
  SELECT * FROM clean_orders_d WHERE order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
    AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
), spent AS (
  SELECT *, 'approval' AS stage, date_diff('second', order_purchase_timestamp, order_approved_at) / 86400 AS days FROM complete
  UNION ALL SELECT *, 'handling', date_diff('second', order_approved_at, order_delivered_carrier_date) / 86400 FROM complete
  UNION ALL SELECT *, 'transit', date_diff('second', order_delivered_carrier_date, order_delivered_customer_date) / 86400 FROM complete
)
SELECT year(pdate), month(pdate), delivery_delay_days > 0, stage, count(*), avg(days), quantile_cont(days, 0.5), quantile_cont(days, 0.9)
FROM spent GROUP BY 1, 2, 3, 4
