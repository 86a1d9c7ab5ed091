SELECT file_id, line_no, sort_key FROM keyed
