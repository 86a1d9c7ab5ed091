, header AS (
  SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS BIGINT) AS seq, line
  FROM lines WHERE starts_with(line, '@') AND file_id IN (SELECT file_id FROM valid)
), nh AS (
  SELECT file_id, count(*) AS n FROM header GROUP BY file_id
)
SELECT file_id, seq, true AS is_header, line FROM header
UNION ALL
SELECT k.file_id,
       coalesce(nh.n, 0) + CAST(row_number() OVER (PARTITION BY k.file_id ORDER BY k.sort_key, k.ordinal, k.line) AS BIGINT),
       false, k.line
FROM keyed k LEFT JOIN nh USING (file_id)
