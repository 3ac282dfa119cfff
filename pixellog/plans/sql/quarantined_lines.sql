SELECT file_name, line_no, line, reason FROM parsed WHERE NOT valid
