-- Per month: active reviewers and reviewers in their first month (DuckDB).
WITH um AS (
  SELECT DISTINCT user_id, strftime(make_timestamp(time * 1000000), '%Y%m') AS month FROM product_reviews WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> '' AND score IS NOT NULL AND time IS NOT NULL
), firsts AS (SELECT user_id, min(month) AS month FROM um GROUP BY 1)
SELECT a.month, CAST(a.n AS BIGINT) AS n_active_users, CAST(coalesce(f.n, 0) AS BIGINT) AS n_new_users
FROM (SELECT month, count(*) AS n FROM um GROUP BY 1) a
LEFT JOIN (SELECT month, count(*) AS n FROM firsts GROUP BY 1) f USING (month)
