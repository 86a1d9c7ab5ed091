SELECT file_id, ordinal, rname, contig_len FROM offs
