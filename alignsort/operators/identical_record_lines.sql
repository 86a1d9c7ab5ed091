SELECT file_id, line, count(*) AS n_copies, min(line_no) AS first_line_no
FROM rec GROUP BY file_id, line HAVING count(*) >= 2
