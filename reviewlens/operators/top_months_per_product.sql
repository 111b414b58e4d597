-- How often and how well each product reached a monthly top five (DuckDB).
WITH avgs AS (
  SELECT strftime(make_timestamp(time * 1000000), '%Y%m') AS month, product_id, floor(sum(score) / count(*) * 1000) / 1000 AS avg_score
  FROM product_reviews WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> '' AND score IS NOT NULL AND time IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY month ORDER BY avg_score DESC) AS rank FROM avgs
)
SELECT product_id, CAST(count(*) AS BIGINT) AS n_top_months, CAST(min(rank) AS BIGINT) AS best_rank,
       min(month) AS first_month, max(month) AS last_month
FROM ranked WHERE rank <= 5 GROUP BY 1
