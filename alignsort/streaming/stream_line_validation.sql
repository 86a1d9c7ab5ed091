SELECT file_id, line_no, reason, line FROM badlines
