SELECT r.file_id, r.rname, count(*) AS n_records
FROM rec r
WHERE r.rname IS NOT NULL AND r.rname <> '*'
  AND r.file_id IN (SELECT file_id FROM counted)
  AND NOT EXISTS (SELECT 1 FROM declared d WHERE d.file_id = r.file_id AND d.rname = r.rname)
GROUP BY r.file_id, r.rname
