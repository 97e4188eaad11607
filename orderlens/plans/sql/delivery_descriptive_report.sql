SELECT 'delivery_dataset' AS report, count(*) AS row_count FROM delivery_rows
UNION ALL SELECT 'delivery_days_histogram', CASE WHEN count(*) > 0 THEN 40 ELSE 0 END FROM delivery_rows
UNION ALL SELECT 'delay_days_histogram', CASE WHEN count(delay_days) > 0 THEN 40 ELSE 0 END FROM delivery_rows
UNION ALL SELECT 'monthly_delivery_trend', count(*) FROM (SELECT DISTINCT year, month FROM delivery_rows)
UNION ALL SELECT 'delivery_box_by_customer_state', count(DISTINCT customer_state) FROM delivery_rows
UNION ALL SELECT 'delivery_box_by_seller_state', count(DISTINCT seller_state) FROM delivery_rows
UNION ALL SELECT 'delivery_correlation', 36
