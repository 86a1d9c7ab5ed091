SELECT file_id, count(*) AS n_records, count(*) FILTER (WHERE rname = '*') AS n_unplaced,
       count(*) FILTER (WHERE rname = '*') / count(*) AS share
FROM rec WHERE rname IS NOT NULL GROUP BY file_id
