SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product' AS table_name, count(*) AS row_count FROM dim_product
UNION ALL SELECT 'dim_seller' AS table_name, count(*) AS row_count FROM dim_seller
UNION ALL SELECT 'dim_order' AS table_name, count(*) AS row_count FROM dim_order
UNION ALL SELECT 'dim_geolocation' AS table_name, count(*) AS row_count FROM dim_geolocation
UNION ALL SELECT 'fact_order_items' AS table_name, CAST(0 AS BIGINT) AS row_count
UNION ALL SELECT 'fact_order_delivery' AS table_name, count(*) AS row_count FROM fact_order_delivery
