-- Reads of sam_lines and merged_sam_lines.
, named AS (
  SELECT file_id, qname, count(*) FILTER (WHERE read_no = 1) = 1 AND count(*) FILTER (WHERE read_no = 2) = 1 AS pair
  FROM sequenced GROUP BY file_id, qname
)
SELECT s.*, s.read_no > 0 AND n.pair AS is_paired FROM sequenced s JOIN named n USING (file_id, qname)
