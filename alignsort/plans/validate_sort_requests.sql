, req AS (
  SELECT DISTINCT request_id, file_id, lower(trim(sort_order)) AS so, lower(trim(layout)) AS lay, n_partitions
  FROM sort_requests
), checked AS (
  SELECT request_id, file_id, so AS sort_order, lay AS layout,
         CAST(coalesce(n_partitions,
              CASE WHEN so = 'coordinate' AND lay = 'aligned' THEN 2700
                   WHEN so = 'coordinate' AND lay = 'sampled' THEN 3000
                   WHEN so = 'position' AND lay = 'sampled' THEN 2700
                   WHEN so = 'position' AND lay = 'fixed' THEN 10
                   WHEN so = 'position' AND lay = 'two_tier' THEN 10
                   WHEN so = 'position' AND lay = 'proportional' THEN 2700 END) AS INTEGER) AS n_eff,
         CASE WHEN file_id NOT IN (SELECT file_id FROM sam_files) THEN 'unknown_file'
              WHEN so IS NULL OR so NOT IN ('coordinate', 'position') THEN 'bad_order'
              WHEN lay IS NULL OR NOT ((so = 'coordinate' AND lay IN ('aligned', 'sampled', 'builtin'))
                   OR (so = 'position' AND lay IN ('builtin', 'sampled', 'fixed', 'two_tier', 'proportional')))
                   THEN 'bad_layout'
              WHEN n_partitions <= 0 THEN 'bad_partitions'
              WHEN (so = 'coordinate' AND file_id NOT IN (SELECT file_id FROM valid))
                OR (so = 'position' AND (file_id NOT IN (SELECT file_id FROM fstats)
                                         OR file_id NOT IN (SELECT file_id FROM posvalid))) THEN 'bad_file'
              ELSE 'ok' END AS status
  FROM req
)
SELECT request_id, file_id, sort_order, layout, n_eff, status FROM checked
