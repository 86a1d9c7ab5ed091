SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY pos) AS BIGINT) AS seq, pos, 'ABCD' AS payload
FROM prec
