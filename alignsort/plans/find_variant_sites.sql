-- Files of sam_lines and merged_sam_lines.
, counting AS (
  SELECT file_id, line_no, rname, pos, contig_len, f[6] AS cigar, f[10] AS seq, f[11] AS qual
  FROM (SELECT *, string_split(line, chr(9)) AS f FROM keyed WHERE rname <> '*')
  WHERE len(f) > 10 AND regexp_full_match(f[2], '[0-9]{1,5}') AND (TRY_CAST(f[2] AS INTEGER) & 1796) = 0
    AND regexp_full_match(f[6], '([0-9]{1,9}[MIDNSHP=X])+')
), moves AS (
  SELECT * EXCLUDE (ops), unnest(ops) AS op, generate_subscripts(ops, 1) AS i
  FROM (SELECT *, regexp_extract_all(cigar, '[0-9]+[MIDNS=X]') AS ops FROM counting)
  WHERE len(qual) >= len(seq)
    AND len(seq) = list_sum(CAST(regexp_extract_all(cigar, '([0-9]+)[MIS=X]', 1) AS BIGINT[]))
), runs AS (
  SELECT *, CAST(op[:-2] AS BIGINT) AS n,
         pos + coalesce(sum(CASE WHEN op[-1] NOT IN ('I', 'S') THEN CAST(op[:-2] AS BIGINT) END) OVER earlier, 0) AS lo,
         1 + coalesce(sum(CASE WHEN op[-1] NOT IN ('D', 'N') THEN CAST(op[:-2] AS BIGINT) END) OVER earlier, 0) AS start
  FROM moves
  WINDOW earlier AS (PARTITION BY file_id, line_no ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), letters AS (
  SELECT file_id, rname, contig_len, CAST(lo + k AS BIGINT) AS pos, upper(seq[CAST(start + k AS BIGINT)]) AS letter,
         unicode(qual[CAST(start + k AS BIGINT)]) - 33 AS quality
  FROM (SELECT *, unnest(range(n)) AS k FROM runs WHERE op[-1] IN ('M', '=', 'X'))
), sites AS (
  SELECT file_id, rname, pos, count(*) AS depth, count(*) FILTER (WHERE letter = 'A') AS n_a,
         count(*) FILTER (WHERE letter = 'C') AS n_c, count(*) FILTER (WHERE letter = 'G') AS n_g,
         count(*) FILTER (WHERE letter = 'T') AS n_t
  FROM letters WHERE letter IN ('A', 'C', 'G', 'T') AND quality >= 13 AND pos BETWEEN 1 AND contig_len
  GROUP BY file_id, rname, pos
)
SELECT * FROM sites
WHERE len(list_filter([n_a, n_c, n_g, n_t], lambda n: n >= 2 AND n * 5 >= depth)) >= 2
