SELECT o.order_id, o.order_status,
  coalesce(p.payments, 0) AS payments, coalesce(l.lines, 0) AS lines,
  coalesce(p.paid, 0) AS payments_total,
  coalesce(l.price, 0) + coalesce(l.freight, 0) AS lines_total,
  coalesce(p.paid, 0) - (coalesce(l.price, 0) + coalesce(l.freight, 0)) AS difference,
  CASE WHEN p.payments IS NULL THEN 'no_payments'
       WHEN l.lines IS NULL THEN 'no_lines'
       WHEN coalesce(p.paid, 0) = coalesce(l.price, 0) + coalesce(l.freight, 0) THEN 'match'
       ELSE 'mismatch' END AS status
FROM clean_orders_d o
LEFT JOIN (
  SELECT CASE WHEN order_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN NULL ELSE order_id END AS order_id,
    count(*) AS payments, sum(payment_value) AS paid
  FROM raw_order_payments GROUP BY 1
) p ON p.order_id = o.order_id
LEFT JOIN (
  SELECT order_id, count(*) AS lines, sum(price) AS price, sum(freight_value) AS freight
  FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM item_lines) GROUP BY order_id
) l ON l.order_id = o.order_id
