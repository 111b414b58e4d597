-- Monthly top-five products with their uncut rank in the previous month (DuckDB).
WITH avgs AS (
  SELECT strftime(make_timestamp(time * 1000000), '%Y%m') AS month, product_id, floor(sum(score) / count(*) * 1000) / 1000 AS avg_score
  FROM product_reviews WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> '' AND score IS NOT NULL AND time IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY month ORDER BY avg_score DESC) AS rank FROM avgs
)
SELECT t.month, t.product_id, CAST(t.rank AS BIGINT) AS rank, CAST(p.rank AS BIGINT) AS prev_rank
FROM ranked t LEFT JOIN ranked p
  ON p.product_id = t.product_id
 AND p.month = strftime(make_date(CAST(t.month[1:4] AS INT), CAST(t.month[5:6] AS INT), 1) - INTERVAL 1 MONTH, '%Y%m')
WHERE t.rank <= 5
