SELECT file_id, line_no, rname FROM rec
