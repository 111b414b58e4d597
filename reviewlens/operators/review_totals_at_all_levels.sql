-- Review totals for everything, each year, month and product, and products by year and month (DuckDB).
WITH r AS (
  SELECT strftime(to_timestamp(time) AT TIME ZONE 'UTC', '%Y') AS year, strftime(to_timestamp(time) AT TIME ZONE 'UTC', '%Y%m') AS month,
         product_id, user_id, score
  FROM product_reviews WHERE product_id <> '' AND user_id <> '' AND score IS NOT NULL AND time IS NOT NULL
)
SELECT year, month, product_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users, CAST(sum(score) AS BIGINT) AS score_sum, avg(score) AS avg_score
FROM r GROUP BY GROUPING SETS ((), (year), (year, month), (product_id), (year, product_id), (year, month, product_id))
HAVING count(*) > 0
