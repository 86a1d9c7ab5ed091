SELECT file_id, line_no, line FROM prec
