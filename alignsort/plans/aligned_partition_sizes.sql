, grid AS (
  SELECT f.file_id, CAST(r.range AS INTEGER) AS partition_id
  FROM (SELECT DISTINCT file_id FROM aligned) f, range(2700) r
)
SELECT g.file_id, g.partition_id, coalesce(c.n, 0) AS n_records
FROM grid g LEFT JOIN (SELECT file_id, bucket, count(*) AS n FROM aligned GROUP BY ALL) c
  ON c.file_id = g.file_id AND c.bucket = g.partition_id
