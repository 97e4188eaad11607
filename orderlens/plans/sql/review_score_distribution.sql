SELECT d.year, f.review_score, count(*) AS item_facts
FROM fact_order_items f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, f.review_score
