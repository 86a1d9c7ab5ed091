, fields AS (
  SELECT file_id, line_no, rname, pos, string_split(line, chr(9)) AS f FROM keyed
), counting AS (
  SELECT file_id, f[1] AS qname, rname, pos, f[6] AS cigar, f[11] AS qual, (CAST(f[2] AS INTEGER) & 16) <> 0 AS reverse
  FROM (SELECT * FROM fields WHERE rname <> '*' AND len(f) >= 11 AND regexp_full_match(f[2], '[0-9]{1,5}')
          AND regexp_full_match(f[6], '([0-9]{1,9}[MIDNSHP=X])+'))
  WHERE (CAST(f[2] AS INTEGER) & 2308) = 0
), ends AS (
  SELECT file_id, qname, rname, reverse,
         CASE WHEN reverse THEN pos - 1 + coalesce(list_sum(CAST(regexp_extract_all(cigar, '([0-9]+)[MDN=X]', 1) AS BIGINT[])), 0)
                + coalesce(list_sum(CAST(regexp_extract_all(regexp_extract(cigar, '([0-9]+[SH])*$'), '([0-9]+)', 1) AS BIGINT[])), 0)
              ELSE pos - coalesce(list_sum(CAST(regexp_extract_all(regexp_extract(cigar, '^([0-9]+[SH])*'), '([0-9]+)', 1) AS BIGINT[])), 0)
         END AS start,
         coalesce(list_sum([unicode(c) - 33 FOR c IN string_split(qual, '') IF unicode(c) - 33 >= 15]), 0) AS score
  FROM counting
), templates AS (
  SELECT file_id, qname, list(DISTINCT (rname, reverse, start) ORDER BY (rname, reverse, start)) AS signature, sum(score) AS score
  FROM ends GROUP BY file_id, qname
), ranked AS (
  SELECT file_id, qname,
         row_number() OVER (PARTITION BY file_id, signature ORDER BY score DESC, encode(qname)) > 1 AS repeats
  FROM templates
)
SELECT t.file_id, t.line_no, coalesce(r.repeats, false) AS is_duplicate
FROM fields t LEFT JOIN ranked r ON r.file_id = t.file_id AND r.qname = t.f[1]
