, counting AS (
  SELECT *, string_split(line, chr(9)) AS f FROM keyed WHERE rname <> '*'
), reads AS (
  SELECT file_id, line_no, rname, pos, contig_len, f[6] AS cigar FROM counting
  WHERE len(f) > 5 AND regexp_full_match(f[2], '[0-9]{1,5}') AND (TRY_CAST(f[2] AS INTEGER) & 1796) = 0
    AND regexp_full_match(f[6], '([0-9]{1,9}[MIDNSHP=X])+')
), moves AS (
  SELECT * EXCLUDE (ops), unnest(ops) AS op, generate_subscripts(ops, 1) AS i
  FROM (SELECT *, regexp_extract_all(cigar, '[0-9]+[MDN=X]') AS ops FROM reads)
), spans AS (
  SELECT *, CAST(op[:-2] AS BIGINT) AS n,
         pos + coalesce(sum(CAST(op[:-2] AS BIGINT)) OVER (PARTITION BY file_id, line_no ORDER BY i
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lo
  FROM moves
), bases AS (
  SELECT file_id, rname, unnest(range(CAST(greatest(lo, 1) AS BIGINT), CAST(least(lo + n, contig_len + 1) AS BIGINT))) AS base
  FROM spans WHERE op[-1] NOT IN ('D', 'N')
), depths AS (
  SELECT file_id, rname, base, count(*) AS depth FROM bases GROUP BY ALL
), summed AS (
  SELECT file_id, rname, count(*) AS covered, max(depth) AS deepest, sum(depth) AS total FROM depths GROUP BY ALL
)
SELECT l.file_id, l.rname, l.contig_len, coalesce(r.n, 0) AS n_records, coalesce(s.covered, 0) AS covered_bases,
       coalesce(s.deepest, 0) AS max_depth,
       CASE WHEN l.contig_len > 0 THEN coalesce(s.covered, 0) / l.contig_len END AS breadth,
       CASE WHEN l.contig_len > 0 THEN coalesce(s.total, 0) / l.contig_len END AS mean_depth
FROM latest l
LEFT JOIN (SELECT file_id, rname, count(*) AS n FROM reads GROUP BY ALL) r USING (file_id, rname)
LEFT JOIN summed s USING (file_id, rname)
WHERE l.rname <> '*' AND l.file_id IN (SELECT file_id FROM valid)
