-- The warehouse built from the raw tables, as DuckDB CTEs: an independent
-- statement of the build rules, used to check the Spark plans.
-- Missing text: NULL or one of '', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None'.
-- Arrival order: row position in the file (row_number() OVER () on a scan).
WITH
ro AS (
  SELECT order_id, customer_id, order_status,
    CASE WHEN order_purchase_timestamp IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE order_purchase_timestamp END AS t1,
    CASE WHEN order_approved_at IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE order_approved_at END AS t2,
    CASE WHEN order_delivered_carrier_date IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE order_delivered_carrier_date END AS t3,
    CASE WHEN order_delivered_customer_date IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE order_delivered_customer_date END AS t4,
    CASE WHEN order_estimated_delivery_date IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE order_estimated_delivery_date END AS t5,
    row_number() OVER () AS pos
  FROM raw_orders
),
ro_first AS (
  SELECT * FROM ro QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos) = 1
),
ro_parsed AS (
  SELECT
    CASE WHEN order_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE order_id END AS order_id,
    CASE WHEN customer_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN order_status IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE order_status END AS order_status,
    CASE WHEN regexp_full_match(t1, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(t1, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
    CASE WHEN regexp_full_match(t2, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(t2, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
    CASE WHEN regexp_full_match(t3, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(t3, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
    CASE WHEN regexp_full_match(t4, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(t4, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
    CASE WHEN regexp_full_match(t5, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(t5, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date,
    pos
  FROM ro_first
),
clean_orders AS (
  SELECT *,
    CAST(floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000) AS INTEGER) AS order_actual_delivery_days,
    CAST(floor(date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) / 86400000000) AS INTEGER) AS order_estimated_delivery_days
  FROM ro_parsed
),
clean_orders_d AS (
  SELECT *, order_actual_delivery_days - order_estimated_delivery_days AS delivery_delay_days,
    CAST(order_purchase_timestamp AS DATE) AS pdate
  FROM clean_orders
),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY first_pos) AS BIGINT) AS date_key, full_date,
    CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
    CAST(year(full_date) AS INTEGER) AS year, dayname(full_date) AS weekday,
    CAST(quarter(full_date) AS INTEGER) AS quarter
  FROM (SELECT pdate AS full_date, min(pos) AS first_pos FROM clean_orders_d WHERE pdate IS NOT NULL GROUP BY pdate)
),
rc AS (
  SELECT
    CASE WHEN customer_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN customer_unique_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE customer_unique_id END AS customer_unique_id,
    CASE WHEN customer_city IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE customer_city END AS customer_city,
    CASE WHEN customer_state IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE customer_state END AS customer_state,
    row_number() OVER () AS pos
  FROM raw_customers
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY pos) AS BIGINT) AS customer_key, customer_id, customer_unique_id,
    coalesce(customer_city, 'Unknown') AS customer_city, coalesce(customer_state, 'Unknown') AS customer_state
  FROM (SELECT * FROM rc QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pos) = 1)
),
rp AS (
  SELECT
    CASE WHEN product_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE product_id END AS product_id,
    CASE WHEN product_category_name IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE product_category_name END AS product_category_name,
    product_weight_g, product_length_cm, product_height_cm, product_width_cm,
    row_number() OVER () AS pos
  FROM raw_products
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY pos) AS BIGINT) AS product_key, product_id,
    coalesce(product_category_name, 'Unknown') AS product_category_name,
    product_weight_g, product_length_cm, product_height_cm, product_width_cm
  FROM (SELECT * FROM rp QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY pos) = 1)
),
rs AS (
  SELECT
    CASE WHEN seller_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE seller_id END AS seller_id,
    CASE WHEN seller_city IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE seller_city END AS seller_city,
    CASE WHEN seller_state IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE seller_state END AS seller_state,
    row_number() OVER () AS pos
  FROM raw_sellers
),
dim_seller AS (
  SELECT CAST(row_number() OVER (ORDER BY pos) AS BIGINT) AS seller_key, seller_id,
    coalesce(seller_city, 'Unknown') AS seller_city, coalesce(seller_state, 'Unknown') AS seller_state
  FROM (SELECT * FROM rs QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY pos) = 1)
),
dim_geolocation AS (
  SELECT CAST(row_number() OVER (ORDER BY pos) AS BIGINT) AS geolocation_key, geolocation_zip_code_prefix,
    coalesce(geolocation_city, 'Unknown') AS geolocation_city, coalesce(geolocation_state, 'Unknown') AS geolocation_state,
    latitude, longitude
  FROM (
    SELECT
      CASE WHEN geolocation_zip_code_prefix IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE geolocation_zip_code_prefix END AS geolocation_zip_code_prefix,
      CASE WHEN geolocation_city IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE geolocation_city END AS geolocation_city,
      CASE WHEN geolocation_state IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE geolocation_state END AS geolocation_state,
      geolocation_lat AS latitude, geolocation_lng AS longitude,
      row_number() OVER () AS pos
    FROM raw_geolocation
  )
),
dim_order AS (
  SELECT CAST(row_number() OVER (ORDER BY pos) AS BIGINT) AS order_key, order_id, order_status,
    order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
    order_delivered_customer_date, order_estimated_delivery_date
  FROM clean_orders_d
),
first_reviews AS (
  SELECT order_id, review_score FROM (
    SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE order_id END AS order_id,
      review_score, row_number() OVER () AS pos
    FROM raw_order_reviews
  ) QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pos) = 1
),
item_lines AS (
  SELECT
    CASE WHEN order_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE order_id END AS order_id,
    order_item_id,
    CASE WHEN product_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE product_id END AS product_id,
    CASE WHEN seller_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE seller_id END AS seller_id,
    price, freight_value,
    row_number() OVER () AS pos
  FROM raw_order_items
),
kept_lines AS (
  SELECT i.*, o.customer_id, o.pdate
  FROM item_lines i JOIN clean_orders_d o ON i.order_id = o.order_id
  WHERE i.product_id IN (SELECT product_id FROM dim_product)
    AND i.seller_id IN (SELECT seller_id FROM dim_seller)
),
fact_order_items AS (
  SELECT CAST(row_number() OVER (ORDER BY f.pos) AS BIGINT) AS order_item_key,
    f.order_id, f.product_id, f.seller_id, f.customer_id,
    CAST(coalesce(d.date_key, 1) AS BIGINT) AS date_key,
    f.price, f.freight_value, CAST(NULL AS DECIMAL(18,2)) AS payment_value,
    r.review_score, 1 AS quantity
  FROM (SELECT * FROM kept_lines QUALIFY row_number() OVER (PARTITION BY order_id, product_id, seller_id ORDER BY pos) = 1) f
  LEFT JOIN first_reviews r ON r.order_id = f.order_id
  LEFT JOIN dim_date d ON d.full_date = f.pdate
),
line_totals AS (
  SELECT order_id, count(order_item_id) AS n, sum(price) AS total FROM item_lines GROUP BY order_id
),
fact_order_delivery AS (
  SELECT CAST(row_number() OVER (ORDER BY o.pos) AS BIGINT) AS delivery_key,
    o.order_id, o.customer_id, CAST(coalesce(d.date_key, 1) AS BIGINT) AS date_key,
    CAST(NULL AS BIGINT) AS geolocation_id,
    CAST(coalesce(t.n, 0) AS INTEGER) AS num_items,
    CAST(coalesce(t.total, 0) AS DECIMAL(18,2)) AS total_order_value,
    o.order_estimated_delivery_days, o.order_actual_delivery_days, o.delivery_delay_days
  FROM clean_orders_d o
  LEFT JOIN line_totals t ON t.order_id = o.order_id
  LEFT JOIN dim_date d ON d.full_date = o.pdate
),
delivery_rows AS (
  SELECT f.order_id, c.customer_state, s.seller_state, d.year, d.month, f.quantity, f.price, f.freight_value,
    date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000 AS delivery_days,
    date_diff('microsecond', o.order_estimated_delivery_date, o.order_delivered_customer_date) / 86400000000 AS delay_days,
    f.review_score
  FROM fact_order_items f
  JOIN dim_customer c ON f.customer_id = c.customer_id
  JOIN dim_seller s ON f.seller_id = s.seller_id
  JOIN dim_date d ON f.date_key = d.date_key
  JOIN dim_order o ON f.order_id = o.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
)
