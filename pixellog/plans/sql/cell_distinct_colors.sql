SELECT x, y, count(*) AS modification_count, count(DISTINCT color) AS distinct_colors,
       count(DISTINCT user_id) AS distinct_users
FROM valid GROUP BY x, y
