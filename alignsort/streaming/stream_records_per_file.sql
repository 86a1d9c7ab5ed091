SELECT file_id, n_lines, n_records FROM fstats
