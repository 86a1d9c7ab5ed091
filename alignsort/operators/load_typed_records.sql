, parts AS (
    SELECT file_id, line_no, string_split(line, chr(9)) AS f
    FROM (SELECT DISTINCT file_id, line_no, line FROM sam_lines) WHERE NOT starts_with(line, '@')
)
SELECT file_id, line_no, f[1] AS qname, CAST(f[2] AS BIGINT) AS flag, f[3] AS rname, CAST(f[4] AS BIGINT) AS pos,
       CAST(f[5] AS BIGINT) AS mapq, f[6] AS cigar, f[7] AS rnext, CAST(f[8] AS BIGINT) AS pnext,
       CAST(f[9] AS BIGINT) AS tlen, f[10] AS seq, f[11] AS qual, f[12:] AS tags
FROM parts
WHERE len(f) >= 11 AND regexp_full_match(f[2], '[0-9]{1,18}') AND regexp_full_match(f[4], '[0-9]{1,18}')
  AND regexp_full_match(f[5], '[0-9]{1,18}') AND regexp_full_match(f[8], '[0-9]{1,18}')
  AND regexp_full_match(f[9], '-?[0-9]{1,18}')
