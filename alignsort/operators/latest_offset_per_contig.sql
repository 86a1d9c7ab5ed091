SELECT file_id, rname, ordinal, contig_offset FROM latest
