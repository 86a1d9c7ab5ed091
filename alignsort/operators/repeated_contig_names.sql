SELECT file_id, rname, count(*) AS n_declarations, max(ordinal) AS last_ordinal
FROM sqp WHERE rname IS NOT NULL
GROUP BY file_id, rname HAVING count(*) >= 2
