SELECT hour, count(DISTINCT (x, y)) AS active_cells FROM valid GROUP BY hour
