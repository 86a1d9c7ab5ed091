-- Reads of sam_lines and merged_sam_lines.
, cycles AS (
  SELECT file_id, read_no, CAST(i AS INTEGER) AS cycle, upper(bases[i]) AS base, unicode(quals[i]) - 33 AS quality
  FROM (SELECT *, unnest(range(1, len(bases) + 1)) AS i FROM sequenced WHERE quals <> '*' AND len(quals) = len(bases))
)
SELECT file_id, read_no, cycle, count(*) AS n_reads, sum(quality) / count(*) AS mean_quality,
       count(*) FILTER (WHERE base IN ('G', 'C')) / nullif(count(*) FILTER (WHERE base IN ('A', 'C', 'G', 'T')), 0) AS gc_share,
       count(*) FILTER (WHERE base = 'N') / count(*) AS n_share
FROM cycles GROUP BY file_id, read_no, cycle
