, d AS (SELECT DISTINCT file_id, path, landed_at FROM sam_files)
SELECT path, arg_max(file_id, (landed_at, file_id)) AS file_id, max(landed_at) AS landed_at,
       count(*) AS n_deliveries
FROM d GROUP BY path
