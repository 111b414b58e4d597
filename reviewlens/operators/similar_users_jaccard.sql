-- User pairs by the Jaccard similarity of their liked products, one fifth or more (DuckDB).
WITH likes AS (
  SELECT DISTINCT product_id, user_id FROM product_reviews
  WHERE product_id <> '' AND user_id <> '' AND score >= 4
),
sizes AS (SELECT user_id, count(*) AS n FROM likes GROUP BY 1),
pairs AS (
  SELECT a.user_id AS user1, b.user_id AS user2, count(*) AS n_common
  FROM likes a JOIN likes b ON a.product_id = b.product_id AND a.user_id < b.user_id GROUP BY 1, 2
),
scored AS (
  SELECT user1, user2, n_common, s.n + t.n - n_common AS n_either
  FROM pairs JOIN sizes s ON s.user_id = user1 JOIN sizes t ON t.user_id = user2
)
SELECT user1, user2, n_common, n_either, n_common / n_either AS jaccard,
       dense_rank() OVER (ORDER BY n_common / n_either DESC) AS rank
FROM scored WHERE 5 * n_common >= n_either
