-- Pairs of users who both liked at least three of the same distinct products (DuckDB).
WITH likes AS (
  SELECT DISTINCT product_id, user_id FROM product_reviews WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> '' AND score IS NOT NULL AND score >= 4
)
SELECT a.user_id AS user1, b.user_id AS user2, CAST(count(*) AS BIGINT) AS n_common,
       list_sort(list(a.product_id)) AS product_ids
FROM likes a JOIN likes b ON a.product_id = b.product_id AND a.user_id < b.user_id
GROUP BY 1, 2 HAVING count(*) >= 3
