SELECT file_id, ordinal, rname, contig_len, contig_offset FROM offs
