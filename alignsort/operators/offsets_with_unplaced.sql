SELECT file_id, ordinal, rname, contig_offset FROM offu
