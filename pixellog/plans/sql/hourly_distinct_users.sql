SELECT hour, count(*) AS modification_count, count(DISTINCT user_id) AS distinct_users
FROM valid GROUP BY hour
