SELECT k.file_id,
       CAST(row_number() OVER (PARTITION BY k.file_id ORDER BY k.sort_key, k.ordinal, k.line) AS BIGINT) AS seq,
       k.sort_key, k.line
FROM keyed k WHERE k.file_id IN (SELECT file_id FROM sam_files)
