-- Products at each user's ten highest truncated averages, ties kept (DuckDB).
WITH avgs AS (
  SELECT user_id, product_id, floor(sum(score) / count(*) * 1000) / 1000 AS avg_score
  FROM product_reviews
  WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> ''
    AND score IS NOT NULL
  GROUP BY user_id, product_id
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY avg_score DESC) AS rank FROM avgs
)
SELECT user_id, product_id, CAST(avg_score AS DOUBLE) AS avg_score, CAST(rank AS BIGINT) AS rank
FROM ranked WHERE rank <= 10
