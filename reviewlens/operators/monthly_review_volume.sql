-- Per month: reviews, distinct reviewers and products, likes, mean score (DuckDB).
SELECT strftime(make_timestamp(time * 1000000), '%Y%m') AS month, CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       CAST(count(DISTINCT product_id) AS BIGINT) AS n_products,
       CAST(count(*) FILTER (WHERE score >= 4) AS BIGINT) AS n_liked,
       CAST(avg(score) AS DOUBLE) AS avg_score
FROM product_reviews WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> '' AND score IS NOT NULL AND time IS NOT NULL GROUP BY 1
