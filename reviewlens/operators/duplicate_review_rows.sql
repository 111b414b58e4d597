-- Rows delivered more than once, with their number of copies (DuckDB).
SELECT id, product_id, user_id, profile_name, helpful_num, helpful_den, score, time, summary, text, CAST(count(*) AS BIGINT) AS n_copies FROM product_reviews
GROUP BY ALL HAVING count(*) >= 2
