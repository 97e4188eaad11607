, texts AS (
  SELECT customer_city AS t FROM raw_customers UNION ALL SELECT seller_city FROM raw_sellers UNION ALL SELECT geolocation_city FROM raw_geolocation
), used AS (
  SELECT t, count(*) AS uses, regexp_replace(regexp_replace(trim(strip_accents(lower(t))), '\s+', ' ', 'g'), ' / [a-z][a-z]$', '') AS city
  FROM texts WHERE t NOT IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') GROUP BY t
)
SELECT t, uses, first_value(t) OVER (PARTITION BY city ORDER BY uses DESC, t) FROM used WHERE city <> ''
