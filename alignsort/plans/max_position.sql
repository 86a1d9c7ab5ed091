SELECT file_id, max_pos FROM pmax
