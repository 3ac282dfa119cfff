SELECT user_id, count(*) AS modification_count FROM valid GROUP BY user_id
