-- Count, sum and both three-decimal averages per month and product (DuckDB).
SELECT strftime(make_timestamp(time * 1000000), '%Y%m') AS month, product_id,
       CAST(count(*) AS BIGINT) AS n_reviews, CAST(sum(score) AS BIGINT) AS score_sum,
       CAST(floor(sum(score) / count(*) * 1000) / 1000 AS DOUBLE) AS avg_floor,
       CAST(sign(sum(score)) * ((2000 * abs(sum(score)) + count(*)) // (2 * count(*))) / 1000 AS DOUBLE) AS avg_rounded
FROM product_reviews
WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> ''
  AND score IS NOT NULL AND time IS NOT NULL
GROUP BY 1, 2
