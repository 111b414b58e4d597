-- Number of user pairs sharing exactly n distinct liked products (DuckDB).
WITH likes AS (
  SELECT DISTINCT product_id, user_id FROM product_reviews WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> '' AND score IS NOT NULL AND score >= 4
), pairs AS (
  SELECT a.user_id, b.user_id, count(*) AS n_common
  FROM likes a JOIN likes b ON a.product_id = b.product_id AND a.user_id < b.user_id
  GROUP BY 1, 2
)
SELECT CAST(n_common AS BIGINT) AS n_common, CAST(count(*) AS BIGINT) AS n_pairs FROM pairs GROUP BY 1
