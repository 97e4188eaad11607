, limits AS (
  SELECT order_id, seller_id, min(CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(replace(shipping_limit_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) AS due
  FROM raw_order_items GROUP BY ALL
), sold AS (
  SELECT seller_id, order_id, sum(price) AS sales, any_value(review_score) AS score FROM fact_order_items GROUP BY ALL
)
SELECT s.seller_id, d.seller_state, count(*), sum(sales),
  count(*) FILTER (order_delivered_carrier_date IS NOT NULL AND due IS NOT NULL),
  count(*) FILTER (order_delivered_carrier_date > due),
  count(delivery_delay_days), count(*) FILTER (delivery_delay_days > 0), avg(score)
FROM sold s JOIN dim_seller d ON d.seller_id = s.seller_id JOIN clean_orders_d o ON o.order_id = s.order_id
LEFT JOIN limits l ON l.order_id = s.order_id AND l.seller_id = s.seller_id
GROUP BY s.seller_id, d.seller_state
