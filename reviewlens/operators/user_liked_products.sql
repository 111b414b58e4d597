-- Each user's distinct liked products (DuckDB).
WITH likes AS (
  SELECT DISTINCT product_id, user_id FROM product_reviews WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> '' AND score IS NOT NULL AND score >= 4
)
SELECT user_id, CAST(count(*) AS BIGINT) AS n_liked, list_sort(list(product_id)) AS product_ids
FROM likes GROUP BY 1
