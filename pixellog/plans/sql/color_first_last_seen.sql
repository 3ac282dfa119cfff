SELECT color, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS modification_count,
       count(DISTINCT user_id) AS distinct_users
FROM valid GROUP BY color
