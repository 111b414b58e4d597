-- The review table with exact copies collapsed (DuckDB).
SELECT DISTINCT id, product_id, user_id, profile_name, helpful_num, helpful_den, score, time, summary, text FROM product_reviews
