SELECT file_id, line_no, sort_key, encode(line) AS payload FROM keyed
