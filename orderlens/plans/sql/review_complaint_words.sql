, rated AS (
  SELECT review_score <= 2 AS low, regexp_extract_all(strip_accents(lower(concat_ws(' ',
    CASE WHEN review_comment_title NOT IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN review_comment_title END,
    CASE WHEN review_comment_message NOT IN ('', 'NA', 'N/A', 'null', 'NULL', 'nan', 'None') THEN review_comment_message END))), '[\p{L}\p{Nd}]+') AS words
  FROM (SELECT DISTINCT * FROM raw_order_reviews) WHERE review_score IN (1, 2, 4, 5)
), held AS (SELECT low, list_distinct(words) AS words FROM rated WHERE len(words) > 0),
size AS (SELECT count(*) FILTER (low) AS l, count(*) FILTER (NOT low) AS h FROM held),
counted AS (SELECT word, count(*) FILTER (low) AS a, count(*) FILTER (NOT low) AS b FROM (SELECT low, unnest(words) AS word FROM held) GROUP BY word)
SELECT word, a, b, ((a + 0.5) / (l - a + 0.5)) / ((b + 0.5) / (h - b + 0.5)) FROM counted, size
