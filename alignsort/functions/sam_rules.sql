-- SAM parsing rules shared by the expected-result statements (DuckDB), as common
-- table expressions over sam_lines, sam_files and sort_requests.
lines AS (
  SELECT DISTINCT file_id, line_no, line FROM sam_lines
),
rec AS (
  SELECT file_id, line_no, line,
         CASE WHEN len(f) >= 3 THEN f[3] END AS rname,
         CASE WHEN len(f) >= 4 AND regexp_full_match(f[4], '[0-9]{1,18}') THEN CAST(f[4] AS BIGINT) END AS pos,
         CASE WHEN len(f) < 4 THEN 'short_record'
              WHEN NOT regexp_full_match(f[4], '[0-9]{1,18}') THEN 'bad_pos' END AS local_rule
  FROM (SELECT *, string_split(line, chr(9)) AS f FROM lines WHERE NOT starts_with(line, '@'))
),
sqp AS (
  SELECT file_id, line_no, line,
         CAST(row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS BIGINT) AS ordinal,
         CASE WHEN len(sn) > 0 THEN substr(sn[1], 4) END AS rname,
         CASE WHEN len(ln) > 0 AND regexp_full_match(substr(ln[1], 4), '[0-9]+')
              THEN TRY_CAST(substr(ln[1], 4) AS BIGINT) END AS contig_len
  FROM (
    SELECT *, list_filter(string_split(line, chr(9)), lambda x: starts_with(x, 'SN:')) AS sn,
              list_filter(string_split(line, chr(9)), lambda x: starts_with(x, 'LN:')) AS ln
    FROM lines WHERE starts_with(line, '@SQ')
  )
),
sqok AS (
  SELECT *, (rname IS NULL OR contig_len IS NULL) AS bad FROM sqp
),
fstats AS (
  SELECT file_id,
         count(*) AS n_lines,
         count(*) FILTER (WHERE NOT starts_with(line, '@')) AS n_records,
         count(*) FILTER (WHERE starts_with(line, '@')) AS n_header,
         count(*) FILTER (WHERE starts_with(line, '@SQ')) AS n_sq,
         count(*) FILTER (WHERE starts_with(line, '@RG')) AS n_rg,
         count(*) FILTER (WHERE starts_with(line, '@PG')) AS n_pg,
         count(*) FILTER (WHERE starts_with(line, '@CO')) AS n_co,
         count(*) FILTER (WHERE starts_with(line, '@HD')) AS n_hd
  FROM lines GROUP BY file_id
),
sqstats AS (
  SELECT file_id, count(*) FILTER (WHERE bad) AS n_bad_sq, CAST(coalesce(sum(contig_len), 0) AS BIGINT) AS genome_len
  FROM sqok GROUP BY file_id
),
counted AS (
  SELECT f.file_id, f.n_sq AS n_contigs, CAST(coalesce(s.genome_len, 0) AS BIGINT) AS genome_len
  FROM fstats f LEFT JOIN sqstats s USING (file_id)
  WHERE coalesce(s.n_bad_sq, 0) = 0
),
offs AS (
  SELECT file_id, ordinal, rname, contig_len,
         CAST(coalesce(sum(contig_len) OVER (PARTITION BY file_id ORDER BY ordinal
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS contig_offset
  FROM sqok WHERE file_id IN (SELECT file_id FROM counted)
),
offu AS (
  SELECT file_id, ordinal, rname, contig_offset, contig_len FROM offs
  UNION ALL
  SELECT file_id, n_contigs, '*', genome_len, CAST(NULL AS BIGINT) FROM counted
),
latest AS (
  SELECT file_id, rname, max(ordinal) AS ordinal,
         arg_max(contig_offset, ordinal) AS contig_offset,
         arg_max(contig_len, ordinal) AS contig_len
  FROM offu GROUP BY file_id, rname
),
declared AS (
  SELECT DISTINCT file_id, rname FROM sqp WHERE rname IS NOT NULL
),
ruled AS (
  SELECT r.*,
         coalesce(r.local_rule,
                  CASE WHEN r.rname = '*' OR d.rname IS NOT NULL THEN NULL ELSE 'unknown_contig' END) AS rule
  FROM rec r LEFT JOIN declared d ON d.file_id = r.file_id AND d.rname = r.rname
),
badlines AS (
  SELECT file_id, line_no, 'bad_sq' AS reason, line FROM sqok WHERE bad
  UNION ALL
  SELECT file_id, line_no, rule, line FROM ruled WHERE rule IS NOT NULL
),
valid AS (
  SELECT file_id FROM fstats WHERE file_id NOT IN (SELECT file_id FROM badlines)
),
posvalid AS (
  SELECT file_id FROM fstats
  WHERE file_id NOT IN (SELECT file_id FROM rec WHERE local_rule IS NOT NULL)
),
keyed AS (
  SELECT r.file_id, r.line_no, r.line, r.rname, r.pos, l.ordinal, l.contig_offset, l.contig_len,
         l.contig_offset + r.pos AS sort_key
  FROM rec r JOIN latest l ON l.file_id = r.file_id AND l.rname = r.rname
  WHERE r.file_id IN (SELECT file_id FROM valid)
),
prec AS (
  SELECT file_id, line_no, line, pos FROM rec WHERE file_id IN (SELECT file_id FROM posvalid)
),
pmax AS (
  SELECT file_id, max(pos) AS max_pos FROM prec GROUP BY file_id
),
aligned AS (
  SELECT k.*, ((c.genome_len // 2700) // 1000 + 1) * 1000 AS width,
         CAST(least(k.sort_key // (((c.genome_len // 2700) // 1000 + 1) * 1000), 2699) AS INTEGER) AS bucket
  FROM keyed k JOIN counted c USING (file_id)
),
fixed AS (
  SELECT p.*, m.max_pos, greatest(m.max_pos // 10, 1) AS width,
         CAST(least(p.pos // greatest(m.max_pos // 10, 1), 9) AS INTEGER) AS bucket
  FROM prec p JOIN pmax m USING (file_id)
),
tiered AS (
  SELECT file_id, line_no, line, pos,
         CAST(least(CASE WHEN b * 10 <= 10 THEN b // 10 ELSE b + 10 END, 19) AS INTEGER) AS bucket
  FROM (SELECT p.*, p.pos // greatest(m.max_pos // 10, 1) AS b FROM prec p JOIN pmax m USING (file_id))
),
scaled AS (
  SELECT p.*, CAST((CAST(p.pos AS HUGEINT) * 2700) // (m.max_pos + 1) AS INTEGER) AS bucket
  FROM prec p JOIN pmax m USING (file_id)
),
sequenced AS (
  SELECT DISTINCT file_id, f[1] AS qname,
         CAST(CASE flag & 192 WHEN 64 THEN 1 WHEN 128 THEN 2 ELSE 0 END AS INTEGER) AS read_no,
         CASE WHEN (flag & 16) = 0 THEN f[10]
              ELSE translate(reverse(f[10]), 'ACGTRYKMBVDHacgtrykmbvdh', 'TGCAYRMKVBHDtgcayrmkvbhd') END AS bases,
         CASE WHEN (flag & 16) = 0 THEN f[11] ELSE reverse(f[11]) END AS quals
  FROM (SELECT *, TRY_CAST(f[2] AS INTEGER) AS flag
        FROM (SELECT file_id, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f FROM lines WHERE NOT starts_with(line, '@'))
        WHERE len(f) >= 11 AND regexp_full_match(f[2], '[0-9]{1,5}') AND f[10] <> '*')
  WHERE (flag & 2304) = 0
)
