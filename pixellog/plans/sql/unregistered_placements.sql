SELECT v.file_name, v.line_no, v.ts, v.user_id, v.color, v.x, v.y FROM valid v
WHERE v.file_name NOT IN (SELECT file_name FROM loaded_files)
