SELECT file_id, n_records FROM fstats
