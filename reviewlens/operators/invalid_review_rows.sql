-- Rows missing product, user, score or time, with the failing fields (DuckDB).
SELECT id, product_id, user_id, score, time,
       list_filter([CASE WHEN product_id IS NULL OR product_id = '' THEN 'product_id' END,
                    CASE WHEN user_id IS NULL OR user_id = '' THEN 'user_id' END,
                    CASE WHEN score IS NULL THEN 'score' END,
                    CASE WHEN time IS NULL THEN 'time' END], lambda x: x IS NOT NULL) AS problems
FROM product_reviews WHERE NOT (product_id IS NOT NULL AND product_id <> '' AND user_id IS NOT NULL AND user_id <> '' AND score IS NOT NULL AND time IS NOT NULL)
