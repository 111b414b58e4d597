-- Per product: counted reviews, reviews with votes, helpful and total votes, helpful share (DuckDB).
SELECT product_id, CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(count(*) FILTER (WHERE helpful_den > 0) AS BIGINT) AS n_voted,
       CAST(coalesce(sum(helpful_num), 0) AS BIGINT) AS helpful_votes,
       CAST(coalesce(sum(helpful_den), 0) AS BIGINT) AS total_votes,
       CASE WHEN sum(helpful_den) > 0 THEN CAST(sum(helpful_num) AS DOUBLE) / sum(helpful_den) END AS helpful_share
FROM product_reviews
WHERE product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> '' AND score IS NOT NULL
GROUP BY 1
