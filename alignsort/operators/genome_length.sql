SELECT file_id, n_contigs, genome_len FROM counted
