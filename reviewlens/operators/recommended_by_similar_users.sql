-- Products liked by two or more similar users and not reviewed by the user, ten best strengths each (DuckDB).
WITH likes AS (
  SELECT DISTINCT product_id, user_id FROM product_reviews
  WHERE product_id <> '' AND user_id <> '' AND score >= 4
),
known AS (
  SELECT DISTINCT product_id, user_id FROM product_reviews
  WHERE product_id <> '' AND user_id <> '' AND score IS NOT NULL
),
similar_users AS (
  SELECT a.user_id, b.user_id AS supporter, count(*) AS n_common
  FROM likes a JOIN likes b ON a.product_id = b.product_id AND a.user_id <> b.user_id
  GROUP BY 1, 2 HAVING count(*) >= 3
),
found AS (
  SELECT s.user_id, l.product_id, count(*) AS n_supporters, CAST(sum(n_common) AS BIGINT) AS strength
  FROM similar_users s JOIN likes l ON l.user_id = s.supporter
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.user_id = s.user_id AND k.product_id = l.product_id)
  GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT * FROM (SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY strength DESC) AS rank FROM found)
WHERE rank <= 10
