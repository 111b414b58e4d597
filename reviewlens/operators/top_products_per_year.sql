-- Products at each UTC year's five highest truncated averages, ties kept (DuckDB).
WITH avgs AS (
  SELECT strftime(make_timestamp(time * 1000000), '%Y') AS year, product_id,
         floor(sum(score) / count(*) * 1000) / 1000 AS avg_score
  FROM product_reviews
  WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> ''
    AND score IS NOT NULL AND time IS NOT NULL
  GROUP BY 1, 2
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY avg_score DESC) AS rank FROM avgs
)
SELECT year, product_id, CAST(avg_score AS DOUBLE) AS avg_score, CAST(rank AS BIGINT) AS rank
FROM ranked WHERE rank <= 5
