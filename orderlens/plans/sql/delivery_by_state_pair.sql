SELECT customer_state, seller_state, count(*) AS n, avg(delivery_days) AS avg_delivery_days,
  avg(delay_days) AS avg_delay_days
FROM delivery_rows GROUP BY customer_state, seller_state
