-- The review table plus one typed row per valid landed line (DuckDB).
WITH parsed AS (
  SELECT file_name, line_no, line, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM review_lines
), fields AS (
  SELECT file_name, line_no, line,
         f[1] AS id, f[2] AS product_id, f[3] AS user_id, f[4] AS profile_name,
         f[5] AS helpful_num, f[6] AS helpful_den, f[7] AS score, f[8] AS time, f[9] AS summary, f[10] AS text
  FROM parsed
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(helpful_num, '-?[0-9]+') THEN TRY_CAST(helpful_num AS INTEGER) END AS hn,
    CASE WHEN regexp_full_match(helpful_den, '-?[0-9]+') THEN TRY_CAST(helpful_den AS INTEGER) END AS hd,
    CASE WHEN regexp_full_match(score, '-?[0-9]+') THEN TRY_CAST(score AS INTEGER) END AS s,
    CASE WHEN regexp_full_match(time, '-?[0-9]+') THEN TRY_CAST(time AS BIGINT) END AS t
  FROM fields
), checked AS (
  SELECT *, CASE WHEN product_id IS NULL OR product_id = '' THEN 'missing_product'
                 WHEN user_id IS NULL OR user_id = '' THEN 'missing_user'
                 WHEN s IS NULL THEN 'bad_score'
                 WHEN t IS NULL THEN 'bad_time' END AS reason
  FROM typed
)
SELECT id, product_id, user_id, profile_name, helpful_num, helpful_den, score, time, summary, text
FROM product_reviews
UNION ALL
SELECT id, product_id, user_id, profile_name, hn, hd, s, t, summary, text FROM checked WHERE reason IS NULL
