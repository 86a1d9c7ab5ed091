SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY pos, line) AS BIGINT) AS seq, pos, line
FROM prec
