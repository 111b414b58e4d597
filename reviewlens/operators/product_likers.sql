-- Products with two or more distinct likers, listing them (DuckDB).
WITH likes AS (
  SELECT DISTINCT product_id, user_id FROM product_reviews WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> '' AND score IS NOT NULL AND score >= 4
)
SELECT product_id, CAST(count(*) AS BIGINT) AS n_likers, list_sort(list(user_id)) AS user_ids
FROM likes GROUP BY 1 HAVING count(*) >= 2
