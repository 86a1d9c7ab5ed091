SELECT l.file_id, l.rname, l.ordinal, coalesce(c.n, 0) AS n_records
FROM latest l
LEFT JOIN (SELECT file_id, rname, count(*) AS n FROM keyed GROUP BY file_id, rname) c USING (file_id, rname)
WHERE l.file_id IN (SELECT file_id FROM valid)
