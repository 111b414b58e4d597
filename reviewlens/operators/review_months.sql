-- Every review with its UTC calendar month, null when time is null (DuckDB).
SELECT id, user_id, product_id, time, strftime(make_timestamp(time * 1000000), '%Y%m') AS month FROM product_reviews
