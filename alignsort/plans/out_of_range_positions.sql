SELECT file_id, line_no, rname, pos, contig_len FROM keyed
WHERE rname <> '*' AND (pos = 0 OR pos > contig_len)
