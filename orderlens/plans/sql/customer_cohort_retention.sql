, bought AS (
  SELECT c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp) AS month, f.total_order_value AS value
  FROM fact_order_delivery f JOIN dim_order o ON o.order_id = f.order_id JOIN dim_customer c ON c.customer_id = f.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
), first_month AS (SELECT person, min(month) AS cohort FROM bought GROUP BY person)
SELECT year(cohort), month(cohort), date_diff('month', cohort, month) AS since, count(DISTINCT person), count(*), sum(value),
  count(DISTINCT person) / (SELECT count(*) FROM first_month x WHERE x.cohort = f.cohort)
FROM bought JOIN first_month f USING (person) GROUP BY cohort, month
