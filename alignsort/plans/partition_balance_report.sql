, parts AS (
  SELECT file_id, 'aligned' AS layout, 2700 AS n_parts, bucket FROM aligned
  UNION ALL SELECT file_id, 'fixed', 10, bucket FROM fixed WHERE file_id IN (SELECT file_id FROM keyed)
  UNION ALL SELECT file_id, 'two_tier', 20, bucket FROM tiered WHERE file_id IN (SELECT file_id FROM keyed)
  UNION ALL SELECT file_id, 'proportional', 2700, bucket FROM scaled WHERE file_id IN (SELECT file_id FROM keyed)
), sizes AS (
  SELECT file_id, layout, n_parts, bucket, count(*) AS n FROM parts GROUP BY ALL
)
SELECT file_id, layout, CAST(n_parts AS INTEGER) AS n_parts, CAST(sum(n) AS BIGINT) AS n_records,
       max(n) AS largest, sum(n) / n_parts AS mean, max(n) / (sum(n) / n_parts) AS skew
FROM sizes GROUP BY file_id, layout, n_parts
