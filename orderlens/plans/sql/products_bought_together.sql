, held AS (SELECT DISTINCT order_id, product_id FROM fact_order_items),
single AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)
SELECT a.product_id, b.product_id, count(*), any_value(x.n), any_value(y.n),
  count(*) * (SELECT count(DISTINCT order_id) FROM held) / (any_value(x.n) * any_value(y.n))
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN single x ON x.product_id = a.product_id JOIN single y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
