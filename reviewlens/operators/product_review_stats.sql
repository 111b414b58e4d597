-- Per product: reviews, reviewers, mean score, score counts and time span (DuckDB).
SELECT product_id, CAST(count(*) AS BIGINT) AS n_reviews, CAST(count(DISTINCT user_id) AS BIGINT) AS n_reviewers,
       CAST(avg(score) AS DOUBLE) AS avg_score,
       CAST(count(*) FILTER (WHERE score = 1) AS BIGINT) AS n_score_1,
       CAST(count(*) FILTER (WHERE score = 2) AS BIGINT) AS n_score_2,
       CAST(count(*) FILTER (WHERE score = 3) AS BIGINT) AS n_score_3,
       CAST(count(*) FILTER (WHERE score = 4) AS BIGINT) AS n_score_4,
       CAST(count(*) FILTER (WHERE score = 5) AS BIGINT) AS n_score_5,
       min(time) AS first_time, max(time) AS last_time
FROM product_reviews WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> '' AND score IS NOT NULL GROUP BY 1
