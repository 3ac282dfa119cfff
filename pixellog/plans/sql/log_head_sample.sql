SELECT file_name, line_no, line FROM placement_lines ORDER BY file_name, line_no LIMIT 10000
