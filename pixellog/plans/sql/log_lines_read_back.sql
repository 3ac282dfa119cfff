-- Lines as read back from text files: a carriage return at the end of a line
-- belongs to the line break.
SELECT file_name, line_no,
       CASE WHEN line LIKE '%' || chr(13) THEN left(line, length(line) - 1) ELSE line END AS line
FROM placement_lines
