SELECT 'raw_customers' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE customer_unique_id IS NULL OR customer_unique_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE customer_zip_code_prefix IS NULL OR customer_zip_code_prefix IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE customer_city IS NULL OR customer_city IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE customer_state IS NULL OR customer_state IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) AS missing_text_cells FROM raw_customers
UNION ALL SELECT 'raw_orders' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE order_status IS NULL OR order_status IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE order_purchase_timestamp IS NULL OR order_purchase_timestamp IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE order_approved_at IS NULL OR order_approved_at IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE order_delivered_carrier_date IS NULL OR order_delivered_carrier_date IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE order_delivered_customer_date IS NULL OR order_delivered_customer_date IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE order_estimated_delivery_date IS NULL OR order_estimated_delivery_date IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) AS missing_text_cells FROM raw_orders
UNION ALL SELECT 'raw_order_items' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE seller_id IS NULL OR seller_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE shipping_limit_date IS NULL OR shipping_limit_date IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) AS missing_text_cells FROM raw_order_items
UNION ALL SELECT 'raw_order_reviews' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE review_id IS NULL OR review_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE review_comment_title IS NULL OR review_comment_title IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE review_comment_message IS NULL OR review_comment_message IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE review_creation_date IS NULL OR review_creation_date IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE review_answer_timestamp IS NULL OR review_answer_timestamp IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) AS missing_text_cells FROM raw_order_reviews
UNION ALL SELECT 'raw_order_payments' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE order_id IS NULL OR order_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE payment_type IS NULL OR payment_type IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) AS missing_text_cells FROM raw_order_payments
UNION ALL SELECT 'raw_products' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE product_category_name IS NULL OR product_category_name IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) AS missing_text_cells FROM raw_products
UNION ALL SELECT 'raw_sellers' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE seller_id IS NULL OR seller_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE seller_zip_code_prefix IS NULL OR seller_zip_code_prefix IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE seller_city IS NULL OR seller_city IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE seller_state IS NULL OR seller_state IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) AS missing_text_cells FROM raw_sellers
UNION ALL SELECT 'raw_geolocation' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL OR geolocation_zip_code_prefix IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE geolocation_city IS NULL OR geolocation_city IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) + count(*) FILTER (WHERE geolocation_state IS NULL OR geolocation_state IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None')) AS missing_text_cells FROM raw_geolocation
