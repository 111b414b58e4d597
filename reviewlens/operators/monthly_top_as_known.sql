-- The monthly top five over the valid lines landed up to each day, as periods in which a row stayed the same (DuckDB).
WITH parsed AS (
  SELECT CASE WHEN len(string_split(file_name, '/')) > 2 THEN string_split(file_name, '/')[2] ELSE '' END AS day,
         string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM review_lines
), days AS (
  SELECT day, row_number() OVER (ORDER BY day) AS no FROM (SELECT DISTINCT day FROM parsed)
), valid AS (
  SELECT day, f[2] AS product_id, TRY_CAST(f[7] AS INTEGER) AS s, TRY_CAST(f[8] AS BIGINT) AS t
  FROM parsed
  WHERE f[2] <> '' AND f[3] <> '' AND regexp_full_match(f[7], '-?[0-9]+') AND regexp_full_match(f[8], '-?[0-9]+')
), totals AS (
  SELECT day, strftime(make_timestamp(t * 1000000), '%Y%m') AS month, product_id, sum(s) AS s, count(*) AS n
  FROM valid WHERE s IS NOT NULL AND t IS NOT NULL GROUP BY ALL
), avgs AS (
  SELECT d.no, month, product_id, floor(sum(s) / sum(n) * 1000) / 1000 AS avg_score
  FROM days d JOIN totals v ON v.day <= d.day GROUP BY ALL
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY no, month ORDER BY avg_score DESC) AS rank FROM avgs
), runs AS (
  SELECT *, no - row_number() OVER (PARTITION BY month, product_id, avg_score, rank ORDER BY no) AS run FROM ranked WHERE rank <= 5
), periods AS (
  SELECT month, product_id, CAST(avg_score AS DOUBLE) AS avg_score, CAST(rank AS BIGINT) AS rank, min(no) AS a, max(no) + 1 AS b
  FROM runs GROUP BY month, product_id, avg_score, rank, run
)
SELECT month, product_id, avg_score, rank, x.day AS valid_from, y.day AS valid_to
FROM periods JOIN days x ON x.no = a LEFT JOIN days y ON y.no = b
