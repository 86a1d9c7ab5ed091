SELECT file_id, line_no, pos, 'ABCD' AS payload FROM prec
