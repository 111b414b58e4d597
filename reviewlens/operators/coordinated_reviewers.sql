-- Pairs of users who reviewed three or more of the same products at most 14 days apart (DuckDB).
WITH r AS (
  SELECT DISTINCT product_id, user_id, time FROM product_reviews
  WHERE product_id <> '' AND user_id <> '' AND score IS NOT NULL AND time IS NOT NULL
),
met AS (
  SELECT DISTINCT a.user_id AS user1, b.user_id AS user2, a.product_id
  FROM r a JOIN r b ON a.product_id = b.product_id AND a.user_id < b.user_id AND abs(a.time - b.time) <= 1209600
)
SELECT user1, user2, count(*) AS n_common, list(product_id ORDER BY product_id) AS product_ids
FROM met GROUP BY ALL HAVING count(*) >= 3
