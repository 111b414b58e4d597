-- Products at each month's five highest truncated averages, ties kept (DuckDB).
WITH counted AS (
  SELECT strftime(make_timestamp(time * 1000000), '%Y%m') AS month, product_id, score
  FROM product_reviews
  WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> ''
    AND score IS NOT NULL AND time IS NOT NULL
), avgs AS (
  SELECT month, product_id, floor(sum(score) / count(*) * 1000) / 1000 AS avg_score
  FROM counted GROUP BY month, product_id
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY month ORDER BY avg_score DESC) AS rank FROM avgs
)
SELECT month, product_id, CAST(avg_score AS DOUBLE) AS avg_score, CAST(rank AS BIGINT) AS rank
FROM ranked WHERE rank <= 5
