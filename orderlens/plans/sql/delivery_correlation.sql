SELECT * FROM (
  WITH x AS (SELECT
  CAST(delivery_days AS DOUBLE) AS delivery_days,
  CAST(delay_days AS DOUBLE) AS delay_days,
  CAST(freight_value AS DOUBLE) AS freight_value,
  CAST(price AS DOUBLE) AS price,
  CAST(quantity AS DOUBLE) AS quantity,
  CAST(review_score AS DOUBLE) AS review_score
  FROM delivery_rows)
  SELECT 'delivery_days' AS col_a, 'delivery_days' AS col_b, CASE WHEN regr_count(delivery_days, delivery_days) >= 2 AND regr_sxx(delivery_days, delivery_days) > 0 AND regr_syy(delivery_days, delivery_days) > 0 THEN 1.0 END AS r FROM x
  UNION ALL SELECT 'delivery_days' AS col_a, 'delay_days' AS col_b, CASE WHEN regr_count(delay_days, delivery_days) >= 2 AND regr_sxx(delay_days, delivery_days) > 0 AND regr_syy(delay_days, delivery_days) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(delay_days, delivery_days) / sqrt(regr_sxx(delay_days, delivery_days) * regr_syy(delay_days, delivery_days)))) END AS r FROM x
  UNION ALL SELECT 'delivery_days' AS col_a, 'freight_value' AS col_b, CASE WHEN regr_count(freight_value, delivery_days) >= 2 AND regr_sxx(freight_value, delivery_days) > 0 AND regr_syy(freight_value, delivery_days) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(freight_value, delivery_days) / sqrt(regr_sxx(freight_value, delivery_days) * regr_syy(freight_value, delivery_days)))) END AS r FROM x
  UNION ALL SELECT 'delivery_days' AS col_a, 'price' AS col_b, CASE WHEN regr_count(price, delivery_days) >= 2 AND regr_sxx(price, delivery_days) > 0 AND regr_syy(price, delivery_days) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(price, delivery_days) / sqrt(regr_sxx(price, delivery_days) * regr_syy(price, delivery_days)))) END AS r FROM x
  UNION ALL SELECT 'delivery_days' AS col_a, 'quantity' AS col_b, CASE WHEN regr_count(quantity, delivery_days) >= 2 AND regr_sxx(quantity, delivery_days) > 0 AND regr_syy(quantity, delivery_days) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(quantity, delivery_days) / sqrt(regr_sxx(quantity, delivery_days) * regr_syy(quantity, delivery_days)))) END AS r FROM x
  UNION ALL SELECT 'delivery_days' AS col_a, 'review_score' AS col_b, CASE WHEN regr_count(review_score, delivery_days) >= 2 AND regr_sxx(review_score, delivery_days) > 0 AND regr_syy(review_score, delivery_days) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(review_score, delivery_days) / sqrt(regr_sxx(review_score, delivery_days) * regr_syy(review_score, delivery_days)))) END AS r FROM x
  UNION ALL SELECT 'delay_days' AS col_a, 'delivery_days' AS col_b, CASE WHEN regr_count(delivery_days, delay_days) >= 2 AND regr_sxx(delivery_days, delay_days) > 0 AND regr_syy(delivery_days, delay_days) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(delivery_days, delay_days) / sqrt(regr_sxx(delivery_days, delay_days) * regr_syy(delivery_days, delay_days)))) END AS r FROM x
  UNION ALL SELECT 'delay_days' AS col_a, 'delay_days' AS col_b, CASE WHEN regr_count(delay_days, delay_days) >= 2 AND regr_sxx(delay_days, delay_days) > 0 AND regr_syy(delay_days, delay_days) > 0 THEN 1.0 END AS r FROM x
  UNION ALL SELECT 'delay_days' AS col_a, 'freight_value' AS col_b, CASE WHEN regr_count(freight_value, delay_days) >= 2 AND regr_sxx(freight_value, delay_days) > 0 AND regr_syy(freight_value, delay_days) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(freight_value, delay_days) / sqrt(regr_sxx(freight_value, delay_days) * regr_syy(freight_value, delay_days)))) END AS r FROM x
  UNION ALL SELECT 'delay_days' AS col_a, 'price' AS col_b, CASE WHEN regr_count(price, delay_days) >= 2 AND regr_sxx(price, delay_days) > 0 AND regr_syy(price, delay_days) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(price, delay_days) / sqrt(regr_sxx(price, delay_days) * regr_syy(price, delay_days)))) END AS r FROM x
  UNION ALL SELECT 'delay_days' AS col_a, 'quantity' AS col_b, CASE WHEN regr_count(quantity, delay_days) >= 2 AND regr_sxx(quantity, delay_days) > 0 AND regr_syy(quantity, delay_days) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(quantity, delay_days) / sqrt(regr_sxx(quantity, delay_days) * regr_syy(quantity, delay_days)))) END AS r FROM x
  UNION ALL SELECT 'delay_days' AS col_a, 'review_score' AS col_b, CASE WHEN regr_count(review_score, delay_days) >= 2 AND regr_sxx(review_score, delay_days) > 0 AND regr_syy(review_score, delay_days) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(review_score, delay_days) / sqrt(regr_sxx(review_score, delay_days) * regr_syy(review_score, delay_days)))) END AS r FROM x
  UNION ALL SELECT 'freight_value' AS col_a, 'delivery_days' AS col_b, CASE WHEN regr_count(delivery_days, freight_value) >= 2 AND regr_sxx(delivery_days, freight_value) > 0 AND regr_syy(delivery_days, freight_value) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(delivery_days, freight_value) / sqrt(regr_sxx(delivery_days, freight_value) * regr_syy(delivery_days, freight_value)))) END AS r FROM x
  UNION ALL SELECT 'freight_value' AS col_a, 'delay_days' AS col_b, CASE WHEN regr_count(delay_days, freight_value) >= 2 AND regr_sxx(delay_days, freight_value) > 0 AND regr_syy(delay_days, freight_value) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(delay_days, freight_value) / sqrt(regr_sxx(delay_days, freight_value) * regr_syy(delay_days, freight_value)))) END AS r FROM x
  UNION ALL SELECT 'freight_value' AS col_a, 'freight_value' AS col_b, CASE WHEN regr_count(freight_value, freight_value) >= 2 AND regr_sxx(freight_value, freight_value) > 0 AND regr_syy(freight_value, freight_value) > 0 THEN 1.0 END AS r FROM x
  UNION ALL SELECT 'freight_value' AS col_a, 'price' AS col_b, CASE WHEN regr_count(price, freight_value) >= 2 AND regr_sxx(price, freight_value) > 0 AND regr_syy(price, freight_value) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(price, freight_value) / sqrt(regr_sxx(price, freight_value) * regr_syy(price, freight_value)))) END AS r FROM x
  UNION ALL SELECT 'freight_value' AS col_a, 'quantity' AS col_b, CASE WHEN regr_count(quantity, freight_value) >= 2 AND regr_sxx(quantity, freight_value) > 0 AND regr_syy(quantity, freight_value) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(quantity, freight_value) / sqrt(regr_sxx(quantity, freight_value) * regr_syy(quantity, freight_value)))) END AS r FROM x
  UNION ALL SELECT 'freight_value' AS col_a, 'review_score' AS col_b, CASE WHEN regr_count(review_score, freight_value) >= 2 AND regr_sxx(review_score, freight_value) > 0 AND regr_syy(review_score, freight_value) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(review_score, freight_value) / sqrt(regr_sxx(review_score, freight_value) * regr_syy(review_score, freight_value)))) END AS r FROM x
  UNION ALL SELECT 'price' AS col_a, 'delivery_days' AS col_b, CASE WHEN regr_count(delivery_days, price) >= 2 AND regr_sxx(delivery_days, price) > 0 AND regr_syy(delivery_days, price) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(delivery_days, price) / sqrt(regr_sxx(delivery_days, price) * regr_syy(delivery_days, price)))) END AS r FROM x
  UNION ALL SELECT 'price' AS col_a, 'delay_days' AS col_b, CASE WHEN regr_count(delay_days, price) >= 2 AND regr_sxx(delay_days, price) > 0 AND regr_syy(delay_days, price) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(delay_days, price) / sqrt(regr_sxx(delay_days, price) * regr_syy(delay_days, price)))) END AS r FROM x
  UNION ALL SELECT 'price' AS col_a, 'freight_value' AS col_b, CASE WHEN regr_count(freight_value, price) >= 2 AND regr_sxx(freight_value, price) > 0 AND regr_syy(freight_value, price) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(freight_value, price) / sqrt(regr_sxx(freight_value, price) * regr_syy(freight_value, price)))) END AS r FROM x
  UNION ALL SELECT 'price' AS col_a, 'price' AS col_b, CASE WHEN regr_count(price, price) >= 2 AND regr_sxx(price, price) > 0 AND regr_syy(price, price) > 0 THEN 1.0 END AS r FROM x
  UNION ALL SELECT 'price' AS col_a, 'quantity' AS col_b, CASE WHEN regr_count(quantity, price) >= 2 AND regr_sxx(quantity, price) > 0 AND regr_syy(quantity, price) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(quantity, price) / sqrt(regr_sxx(quantity, price) * regr_syy(quantity, price)))) END AS r FROM x
  UNION ALL SELECT 'price' AS col_a, 'review_score' AS col_b, CASE WHEN regr_count(review_score, price) >= 2 AND regr_sxx(review_score, price) > 0 AND regr_syy(review_score, price) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(review_score, price) / sqrt(regr_sxx(review_score, price) * regr_syy(review_score, price)))) END AS r FROM x
  UNION ALL SELECT 'quantity' AS col_a, 'delivery_days' AS col_b, CASE WHEN regr_count(delivery_days, quantity) >= 2 AND regr_sxx(delivery_days, quantity) > 0 AND regr_syy(delivery_days, quantity) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(delivery_days, quantity) / sqrt(regr_sxx(delivery_days, quantity) * regr_syy(delivery_days, quantity)))) END AS r FROM x
  UNION ALL SELECT 'quantity' AS col_a, 'delay_days' AS col_b, CASE WHEN regr_count(delay_days, quantity) >= 2 AND regr_sxx(delay_days, quantity) > 0 AND regr_syy(delay_days, quantity) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(delay_days, quantity) / sqrt(regr_sxx(delay_days, quantity) * regr_syy(delay_days, quantity)))) END AS r FROM x
  UNION ALL SELECT 'quantity' AS col_a, 'freight_value' AS col_b, CASE WHEN regr_count(freight_value, quantity) >= 2 AND regr_sxx(freight_value, quantity) > 0 AND regr_syy(freight_value, quantity) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(freight_value, quantity) / sqrt(regr_sxx(freight_value, quantity) * regr_syy(freight_value, quantity)))) END AS r FROM x
  UNION ALL SELECT 'quantity' AS col_a, 'price' AS col_b, CASE WHEN regr_count(price, quantity) >= 2 AND regr_sxx(price, quantity) > 0 AND regr_syy(price, quantity) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(price, quantity) / sqrt(regr_sxx(price, quantity) * regr_syy(price, quantity)))) END AS r FROM x
  UNION ALL SELECT 'quantity' AS col_a, 'quantity' AS col_b, CASE WHEN regr_count(quantity, quantity) >= 2 AND regr_sxx(quantity, quantity) > 0 AND regr_syy(quantity, quantity) > 0 THEN 1.0 END AS r FROM x
  UNION ALL SELECT 'quantity' AS col_a, 'review_score' AS col_b, CASE WHEN regr_count(review_score, quantity) >= 2 AND regr_sxx(review_score, quantity) > 0 AND regr_syy(review_score, quantity) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(review_score, quantity) / sqrt(regr_sxx(review_score, quantity) * regr_syy(review_score, quantity)))) END AS r FROM x
  UNION ALL SELECT 'review_score' AS col_a, 'delivery_days' AS col_b, CASE WHEN regr_count(delivery_days, review_score) >= 2 AND regr_sxx(delivery_days, review_score) > 0 AND regr_syy(delivery_days, review_score) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(delivery_days, review_score) / sqrt(regr_sxx(delivery_days, review_score) * regr_syy(delivery_days, review_score)))) END AS r FROM x
  UNION ALL SELECT 'review_score' AS col_a, 'delay_days' AS col_b, CASE WHEN regr_count(delay_days, review_score) >= 2 AND regr_sxx(delay_days, review_score) > 0 AND regr_syy(delay_days, review_score) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(delay_days, review_score) / sqrt(regr_sxx(delay_days, review_score) * regr_syy(delay_days, review_score)))) END AS r FROM x
  UNION ALL SELECT 'review_score' AS col_a, 'freight_value' AS col_b, CASE WHEN regr_count(freight_value, review_score) >= 2 AND regr_sxx(freight_value, review_score) > 0 AND regr_syy(freight_value, review_score) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(freight_value, review_score) / sqrt(regr_sxx(freight_value, review_score) * regr_syy(freight_value, review_score)))) END AS r FROM x
  UNION ALL SELECT 'review_score' AS col_a, 'price' AS col_b, CASE WHEN regr_count(price, review_score) >= 2 AND regr_sxx(price, review_score) > 0 AND regr_syy(price, review_score) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(price, review_score) / sqrt(regr_sxx(price, review_score) * regr_syy(price, review_score)))) END AS r FROM x
  UNION ALL SELECT 'review_score' AS col_a, 'quantity' AS col_b, CASE WHEN regr_count(quantity, review_score) >= 2 AND regr_sxx(quantity, review_score) > 0 AND regr_syy(quantity, review_score) > 0 THEN greatest(-1.0, least(1.0, regr_sxy(quantity, review_score) / sqrt(regr_sxx(quantity, review_score) * regr_syy(quantity, review_score)))) END AS r FROM x
  UNION ALL SELECT 'review_score' AS col_a, 'review_score' AS col_b, CASE WHEN regr_count(review_score, review_score) >= 2 AND regr_sxx(review_score, review_score) > 0 AND regr_syy(review_score, review_score) > 0 THEN 1.0 END AS r FROM x
)
