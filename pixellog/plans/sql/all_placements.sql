SELECT file_name, line_no, ts, user_id, color, x, y FROM valid
