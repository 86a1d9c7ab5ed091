SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY pos, line) AS BIGINT) AS seq,
       bucket, pos, CAST(pos AS VARCHAR) || chr(9) || line AS out_line
FROM fixed
