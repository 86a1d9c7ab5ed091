, hd AS (
  SELECT file_id, arg_min(line, line_no) AS line FROM lines WHERE starts_with(line, '@HD') GROUP BY file_id
), so AS (
  SELECT file_id,
         CASE WHEN len(s) > 0 THEN substr(s[1], 4) END AS claimed_order
  FROM (SELECT file_id, list_filter(string_split(line, chr(9)), lambda x: starts_with(x, 'SO:')) AS s FROM hd)
)
SELECT f.file_id, f.n_header, f.n_sq, f.n_rg, f.n_pg, f.n_co, f.n_hd > 0 AS has_hd, so.claimed_order
FROM fstats f LEFT JOIN so USING (file_id)
