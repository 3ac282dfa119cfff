SELECT x, y, color, count(*) AS modification_count FROM valid GROUP BY x, y, color
