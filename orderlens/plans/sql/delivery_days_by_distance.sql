SELECT CAST(floor(dist / 100) * 100 AS INTEGER) AS distance_from_km,
  CAST(floor(dist / 100) * 100 AS INTEGER) + 100 AS distance_to_km,
  count(*) AS n, avg(dist) AS avg_distance_km, avg(delivery_days) AS avg_delivery_days
FROM (
  SELECT delivery_days, 2 * 6371.0088 * asin(CASE WHEN sqrt(a) > 1 THEN 1.0 ELSE sqrt(a) END) AS dist
  FROM (
    SELECT date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000 AS delivery_days,
      pow(sin((radians(sp.lat) - radians(cp.lat)) / 2), 2)
        + cos(radians(cp.lat)) * cos(radians(sp.lat)) * pow(sin((radians(sp.lng) - radians(cp.lng)) / 2), 2) AS a
    FROM fact_order_items f
    JOIN dim_order o ON f.order_id = o.order_id
    JOIN dim_customer c ON f.customer_id = c.customer_id
    JOIN dim_seller s ON f.seller_id = s.seller_id
    LEFT JOIN (
      SELECT customer_id, zip FROM (
        SELECT CASE WHEN customer_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE customer_id END AS customer_id,
          CASE WHEN customer_zip_code_prefix IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE customer_zip_code_prefix END AS zip,
          row_number() OVER () AS pos
        FROM raw_customers
      ) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pos) = 1
    ) cz ON cz.customer_id = f.customer_id
    LEFT JOIN (
      SELECT seller_id, zip FROM (
        SELECT CASE WHEN seller_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE seller_id END AS seller_id,
          CASE WHEN seller_zip_code_prefix IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE seller_zip_code_prefix END AS zip,
          row_number() OVER () AS pos
        FROM raw_sellers
      ) QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY pos) = 1
    ) sz ON sz.seller_id = f.seller_id
    LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, avg(latitude) AS lat, avg(longitude) AS lng FROM dim_geolocation GROUP BY 1) cp ON cp.zip = cz.zip
    LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, avg(latitude) AS lat, avg(longitude) AS lng FROM dim_geolocation GROUP BY 1) sp ON sp.zip = sz.zip
    WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
  )
)
GROUP BY 1, 2
