SELECT file_id,
       CAST(row_number() OVER (PARTITION BY file_id ORDER BY sort_key, ordinal, line) AS BIGINT) AS seq,
       sort_key, ordinal, line
FROM keyed
