SELECT r.order_id, r.customer_state, r.delivery_days
FROM delivery_rows r
JOIN (
  SELECT customer_state, quantile_cont(delivery_days, 0.25) AS q1, quantile_cont(delivery_days, 0.75) AS q3
  FROM delivery_rows GROUP BY customer_state
) b ON r.customer_state IS NOT DISTINCT FROM b.customer_state
WHERE r.delivery_days < b.q1 - 1.5 * (b.q3 - b.q1) OR r.delivery_days > b.q3 + 1.5 * (b.q3 - b.q1)
