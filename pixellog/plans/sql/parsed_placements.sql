SELECT file_name, line_no, ts, user_id, color, x, y, valid FROM parsed
