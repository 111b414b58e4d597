-- Ordered pairs of products with three or more common likers (DuckDB).
WITH likes AS (
  SELECT DISTINCT product_id, user_id FROM product_reviews
  WHERE product_id <> '' AND user_id <> '' AND score >= 4
),
sizes AS (SELECT product_id, count(*) AS n FROM likes GROUP BY 1),
pairs AS (
  SELECT a.product_id, b.product_id AS also_liked_id, count(*) AS n_common
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.product_id <> b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT p.product_id, also_liked_id, n_common, n_common / s.n AS share,
       n_common / s.n / (t.n / (SELECT count(DISTINCT user_id) FROM likes)) AS lift
FROM pairs p JOIN sizes s ON s.product_id = p.product_id JOIN sizes t ON t.product_id = also_liked_id
