-- Similar users from the saved liker-pair lines alone (DuckDB).
WITH pieces AS (
  SELECT file_name, line_no, substr(line, strpos(line, chr(9)) + 1) AS product_id,
         unnest(string_split(substr(line, 1, strpos(line, chr(9)) - 1), '&')) AS piece
  FROM liker_pair_lines WHERE strpos(line, chr(9)) > 0
), exploded AS (
  SELECT file_name, line_no,
         CASE WHEN strpos(piece, ',') > 0 THEN substr(piece, 1, strpos(piece, ',') - 1) ELSE piece END AS user1,
         CASE WHEN strpos(piece, ',') > 0 THEN substr(piece, strpos(piece, ',') + 1) END AS user2,
         product_id
  FROM pieces WHERE piece <> ''
), triples AS (SELECT DISTINCT user1, user2, product_id FROM exploded)
SELECT user1, user2, CAST(count(*) AS BIGINT) AS n_common, list_sort(list(product_id)) AS product_ids
FROM triples GROUP BY 1, 2 HAVING count(*) >= 3
