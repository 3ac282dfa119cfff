SELECT hour, count(*) AS modification_count FROM valid GROUP BY hour
