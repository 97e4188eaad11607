SELECT CAST(floor(delay_days) AS BIGINT) AS delay_bucket, count(*) AS n_rows,
  count(review_score) AS n_scored, avg(review_score) AS avg_review_score
FROM delivery_rows WHERE delay_days IS NOT NULL GROUP BY 1
