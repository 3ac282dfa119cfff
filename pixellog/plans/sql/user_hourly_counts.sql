SELECT user_id, hour, count(*) AS modification_count FROM valid GROUP BY user_id, hour
