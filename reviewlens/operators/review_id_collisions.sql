-- Ids shared by two or more different reviews (DuckDB).
WITH v AS (SELECT id, product_id, user_id, profile_name, helpful_num, helpful_den, score, time, summary, text, count(*) AS n FROM product_reviews GROUP BY ALL)
SELECT id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_variants
FROM v GROUP BY id HAVING count(*) >= 2
