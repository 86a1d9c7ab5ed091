, hd AS (
  SELECT file_id, arg_min(line, line_no) AS line FROM lines WHERE starts_with(line, '@HD') GROUP BY file_id
), so AS (
  SELECT file_id, CASE WHEN len(s) > 0 THEN substr(s[1], 4) END AS claimed
  FROM (SELECT file_id, list_filter(string_split(line, chr(9)), lambda x: starts_with(x, 'SO:')) AS s FROM hd)
), steps AS (
  SELECT file_id,
         (lead(sort_key) OVER w < sort_key)
           OR (lead(sort_key) OVER w = sort_key AND lead(ordinal) OVER w < ordinal) AS down
  FROM keyed WINDOW w AS (PARTITION BY file_id ORDER BY line_no)
)
SELECT s.file_id, coalesce(so.claimed = 'coordinate', false) AS claims_coordinate,
       NOT coalesce(bool_or(s.down), false) AS is_sorted, count(*) AS n_records
FROM steps s LEFT JOIN so USING (file_id)
GROUP BY s.file_id, so.claimed
