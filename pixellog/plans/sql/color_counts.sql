SELECT color, count(*) AS modification_count FROM valid GROUP BY color
