SELECT file_id, line_no, pos FROM prec
