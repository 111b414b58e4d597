-- Number of counted reviews per month and score (DuckDB).
SELECT strftime(make_timestamp(time * 1000000), '%Y%m') AS month, score, CAST(count(*) AS BIGINT) AS n_reviews
FROM product_reviews WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> '' AND score IS NOT NULL AND time IS NOT NULL GROUP BY 1, 2
