SELECT g AS state, n, q1, median, q3,
  least(coalesce(wl, q1), q1) AS whisker_lo, greatest(coalesce(wh, q3), q3) AS whisker_hi, n_outliers
FROM (
  SELECT b.g, b.n, b.q1, b.median, b.q3,
    min(CASE WHEN r.v >= b.q1 - 1.5 * (b.q3 - b.q1) THEN r.v END) AS wl,
    max(CASE WHEN r.v <= b.q3 + 1.5 * (b.q3 - b.q1) THEN r.v END) AS wh,
    count(*) FILTER (WHERE r.v < b.q1 - 1.5 * (b.q3 - b.q1) OR r.v > b.q3 + 1.5 * (b.q3 - b.q1)) AS n_outliers
  FROM (SELECT customer_state AS g, delivery_days AS v FROM delivery_rows) r
  JOIN (
    SELECT customer_state AS g, count(*) AS n, quantile_cont(delivery_days, 0.25) AS q1,
      quantile_cont(delivery_days, 0.5) AS median, quantile_cont(delivery_days, 0.75) AS q3
    FROM delivery_rows GROUP BY customer_state
  ) b ON r.g IS NOT DISTINCT FROM b.g
  GROUP BY b.g, b.n, b.q1, b.median, b.q3
)
