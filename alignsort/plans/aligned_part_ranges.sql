SELECT file_id, bucket AS part, count(*) AS n_records, min(sort_key) AS first_key, max(sort_key) AS last_key
FROM aligned GROUP BY file_id, bucket
