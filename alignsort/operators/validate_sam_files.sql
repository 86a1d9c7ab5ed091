, ranks AS (
  SELECT file_id, min(CASE reason WHEN 'bad_sq' THEN 0 WHEN 'short_record' THEN 1
                                  WHEN 'bad_pos' THEN 2 ELSE 3 END) AS rk
  FROM badlines GROUP BY file_id
), files AS (
  SELECT DISTINCT file_id FROM sam_files
)
SELECT d.file_id,
       coalesce(f.n_lines, 0) AS n_lines,
       coalesce(f.n_records, 0) AS n_records,
       CASE WHEN f.file_id IS NULL THEN 'empty' WHEN r.rk IS NULL THEN 'valid' ELSE 'invalid' END AS status,
       CASE r.rk WHEN 0 THEN 'bad_sq' WHEN 1 THEN 'short_record' WHEN 2 THEN 'bad_pos' WHEN 3 THEN 'unknown_contig' END AS reason,
       d.file_id NOT IN (SELECT file_id FROM rec WHERE local_rule IS NOT NULL) AS position_valid
FROM files d LEFT JOIN fstats f USING (file_id) LEFT JOIN ranks r USING (file_id)
