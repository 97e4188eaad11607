SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, order_status, count(*) AS orders
FROM dim_order GROUP BY 1, 2
