SELECT CAST(x // 256 AS INTEGER) AS tile_x, CAST(y // 256 AS INTEGER) AS tile_y,
       count(*) AS modification_count, count(DISTINCT (x, y)) AS distinct_cells,
       count(DISTINCT user_id) AS distinct_users
FROM valid WHERE x BETWEEN 0 AND 1999 AND y BETWEEN 0 AND 1999
GROUP BY 1, 2
