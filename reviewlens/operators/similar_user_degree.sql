-- For each user in a similar pair: number of similar users and largest overlap (DuckDB).
WITH likes AS (
  SELECT DISTINCT product_id, user_id FROM product_reviews WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> '' AND score IS NOT NULL AND score >= 4
), pairs AS (
  SELECT a.user_id AS user1, b.user_id AS user2, count(*) AS n_common
  FROM likes a JOIN likes b ON a.product_id = b.product_id AND a.user_id < b.user_id
  GROUP BY 1, 2 HAVING count(*) >= 3
), ends AS (
  SELECT user1 AS user_id, n_common FROM pairs UNION ALL SELECT user2, n_common FROM pairs
)
SELECT user_id, CAST(count(*) AS BIGINT) AS n_similar, CAST(max(n_common) AS BIGINT) AS max_common
FROM ends GROUP BY 1
