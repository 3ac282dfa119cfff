SELECT color, count(*) AS modification_count,
       count(DISTINCT (ts, user_id, color, x, y)) AS distinct_placements
FROM valid GROUP BY color
