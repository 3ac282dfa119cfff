SELECT x, y, count(*) AS modification_count FROM valid GROUP BY x, y
