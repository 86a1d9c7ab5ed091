SELECT file_id, line_no, ordinal, line FROM sqp
