-- Per user: reviews, products, liked products, mean score and time span (DuckDB).
SELECT user_id, CAST(count(*) AS BIGINT) AS n_reviews, CAST(count(DISTINCT product_id) AS BIGINT) AS n_products,
       CAST(count(DISTINCT product_id) FILTER (WHERE score >= 4) AS BIGINT) AS n_liked_products,
       CAST(avg(score) AS DOUBLE) AS avg_score, min(time) AS first_time, max(time) AS last_time
FROM product_reviews WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> '' AND score IS NOT NULL GROUP BY 1
