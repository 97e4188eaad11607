SELECT product_category_name, items, total_price, total_freight,
  CASE WHEN total_price <> 0 THEN CAST(total_freight AS DOUBLE) / CAST(total_price AS DOUBLE) END AS freight_share
FROM (
  SELECT p.product_category_name, count(*) AS items,
    sum(CASE WHEN f.freight_value IS NOT NULL THEN f.price END) AS total_price,
    sum(f.freight_value) AS total_freight
  FROM fact_order_items f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY p.product_category_name
)
