SELECT file_id, line_no, pos, bucket FROM fixed
