-- Each (user1, user2, product) where both users liked the product (DuckDB).
WITH likes AS (
  SELECT DISTINCT product_id, user_id FROM product_reviews WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> '' AND score IS NOT NULL AND score >= 4
)
SELECT a.user_id AS user1, b.user_id AS user2, a.product_id
FROM likes a JOIN likes b ON a.product_id = b.product_id AND a.user_id < b.user_id
