SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS modification_count,
       count(DISTINCT (x, y)) AS distinct_cells
FROM valid GROUP BY user_id
