-- Products at each month's five highest review counts, ties kept (DuckDB).
WITH c AS (
  SELECT strftime(make_timestamp(time * 1000000), '%Y%m') AS month, product_id, count(*) AS n_reviews
  FROM product_reviews WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> '' AND score IS NOT NULL AND time IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, dense_rank() OVER (PARTITION BY month ORDER BY n_reviews DESC) AS rank FROM c)
SELECT month, product_id, CAST(n_reviews AS BIGINT) AS n_reviews, CAST(rank AS BIGINT) AS rank FROM r WHERE rank <= 5
