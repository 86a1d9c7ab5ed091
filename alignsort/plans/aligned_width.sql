SELECT file_id, genome_len, CAST(2700 AS INTEGER) AS n_parts, ((genome_len // 2700) // 1000 + 1) * 1000 AS width
FROM counted
