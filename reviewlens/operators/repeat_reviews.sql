-- (user, product) pairs reviewed two or more times, with spreads (DuckDB).
SELECT user_id, product_id, CAST(count(*) AS BIGINT) AS n_reviews, min(score) AS min_score,
       max(score) AS max_score, min(time) AS first_time, max(time) AS last_time
FROM product_reviews WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> '' AND score IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
