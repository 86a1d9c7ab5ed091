, compared AS (
  SELECT path, file_id, lag(file_id) OVER (PARTITION BY path ORDER BY landed_at, file_id) AS previous_file_id
  FROM (SELECT DISTINCT path, file_id, landed_at FROM sam_files)
), counts AS (
  SELECT file_id, line, count(*) AS n FROM rec GROUP BY file_id, line
), later AS (
  SELECT c.*, n.line, n.n FROM compared c JOIN counts n ON n.file_id = c.file_id WHERE c.previous_file_id IS NOT NULL
), earlier AS (
  SELECT c.*, n.line, n.n FROM compared c JOIN counts n ON n.file_id = c.previous_file_id
)
SELECT path, file_id, previous_file_id, line, coalesce(e.n, 0) AS n_before, coalesce(l.n, 0) AS n_after
FROM later l FULL JOIN earlier e USING (path, file_id, previous_file_id, line)
WHERE coalesce(e.n, 0) <> coalesce(l.n, 0)
