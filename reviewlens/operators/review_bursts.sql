-- Periods in which a product's reviews pile up to ten times its usual pace, by three or more users (DuckDB).
WITH p AS (
  SELECT DISTINCT product_id, user_id, time // 86400 AS day FROM product_reviews
  WHERE product_id <> '' AND user_id <> '' AND score IS NOT NULL AND time IS NOT NULL
),
total AS (SELECT product_id, count(*) AS t FROM p GROUP BY 1),
spans AS (
  SELECT s.product_id, s.day AS start
  FROM (SELECT DISTINCT product_id, day FROM p) s
  JOIN p ON p.product_id = s.product_id AND p.day BETWEEN s.day AND s.day + 13
  JOIN total ON total.product_id = s.product_id
  GROUP BY s.product_id, s.day, t
  HAVING count(DISTINCT p.user_id) >= 3 AND count(*) * (SELECT max(day) - min(day) + 1 FROM p) >= 10 * t * 14
),
flagged AS (
  SELECT *, start - lag(start, 1, start - 99) OVER (PARTITION BY product_id ORDER BY start) > 13 AS fresh FROM spans
),
numbered AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY product_id ORDER BY start) AS burst FROM flagged
)
SELECT n.product_id, DATE '1970-01-01' + CAST(min(p.day) AS INT) AS first_day, DATE '1970-01-01' + CAST(max(p.day) AS INT) AS last_day,
       count(DISTINCT (p.user_id, p.day)) AS n_posts, count(DISTINCT p.user_id) AS n_users
FROM numbered n JOIN p ON p.product_id = n.product_id AND p.day BETWEEN n.start AND n.start + 13
GROUP BY n.product_id, n.burst
