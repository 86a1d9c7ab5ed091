, d AS (SELECT DISTINCT file_id, path, landed_at FROM sam_files WHERE file_id IN (SELECT file_id FROM valid)),
winner AS (SELECT path, arg_max(file_id, (landed_at, file_id)) AS file_id FROM d GROUP BY path)
SELECT w.path, k.file_id,
       CAST(row_number() OVER (PARTITION BY k.file_id ORDER BY k.sort_key, k.ordinal, k.line) AS BIGINT) AS seq,
       k.line
FROM keyed k JOIN winner w USING (file_id)
