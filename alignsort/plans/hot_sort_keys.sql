SELECT file_id, CAST(rk AS INTEGER) AS rank, sort_key, n_records FROM (
  SELECT file_id, sort_key, n_records,
         row_number() OVER (PARTITION BY file_id ORDER BY n_records DESC, sort_key) AS rk
  FROM (SELECT file_id, sort_key, count(*) AS n_records FROM keyed GROUP BY file_id, sort_key HAVING count(*) >= 2)
) WHERE rk <= 10
