, flags AS (
    SELECT file_id, CASE WHEN NOT starts_with(line, '@') AND regexp_full_match(split_part(line, chr(9), 2), '[0-9]{1,5}')
                         THEN CAST(split_part(line, chr(9), 2) AS INTEGER) END AS f
    FROM (SELECT DISTINCT file_id, line_no, line FROM sam_lines)
)
SELECT file_id, count(f) AS n_records,
       count(*) FILTER (WHERE f & 2304 = 0) AS n_primary,
       count(*) FILTER (WHERE f & 256 > 0) AS n_secondary,
       count(*) FILTER (WHERE f & 2304 = 2048) AS n_supplementary,
       count(*) FILTER (WHERE f & 1024 > 0) AS n_duplicate,
       count(*) FILTER (WHERE f & 4 = 0) AS n_mapped,
       count(*) FILTER (WHERE f & 2305 = 1) AS n_paired,
       count(*) FILTER (WHERE f & 2369 = 65) AS n_first,
       count(*) FILTER (WHERE f & 2433 = 129) AS n_second,
       count(*) FILTER (WHERE f & 2311 = 3) AS n_proper,
       count(*) FILTER (WHERE f & 2317 = 1) AS n_both_mapped,
       count(*) FILTER (WHERE f & 2317 = 9) AS n_singleton
FROM flags GROUP BY file_id
