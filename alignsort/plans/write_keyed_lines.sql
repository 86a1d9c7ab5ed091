SELECT file_id, line_no, CAST(pos AS VARCHAR) || chr(9) || line AS out_line FROM prec
