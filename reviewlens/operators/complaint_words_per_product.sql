-- Words that a product's critics use more than its fans, at the ten largest differences (DuckDB).
WITH counted AS (
  SELECT product_id, user_id, score < 4 AS critic, summary, text FROM product_reviews
  WHERE product_id <> '' AND user_id <> '' AND score IS NOT NULL
),
users AS (
  SELECT product_id, count(DISTINCT user_id) FILTER (critic) AS critics, count(DISTINCT user_id) FILTER (NOT critic) AS fans
  FROM counted GROUP BY 1
),
used AS (
  SELECT product_id, user_id, critic, lower(unnest(regexp_extract_all(concat_ws(' ', summary, text), '\p{L}+'))) AS word FROM counted
),
words AS (
  SELECT product_id, word, count(DISTINCT user_id) FILTER (critic) AS n_critics, count(DISTINCT user_id) FILTER (NOT critic) AS n_fans
  FROM used GROUP BY 1, 2
),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY product_id ORDER BY n_critics * greatest(fans, 1) - n_fans * critics DESC) AS rank
  FROM words JOIN users USING (product_id)
  WHERE n_critics >= 3 AND n_critics * greatest(fans, 1) > n_fans * critics
)
SELECT product_id, word, n_critics, n_critics / critics AS critic_share, n_fans / greatest(fans, 1) AS fan_share, rank
FROM ranked WHERE rank <= 10
