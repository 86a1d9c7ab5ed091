SELECT file_id, line_no, rname, pos, ordinal, contig_offset FROM keyed
