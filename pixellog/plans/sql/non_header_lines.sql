SELECT file_name, line_no, line FROM kept
