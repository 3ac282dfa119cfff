, f AS (SELECT user_id, min(hour) AS hour FROM valid GROUP BY user_id),
h AS (SELECT hour, count(*) AS new_users FROM f GROUP BY hour)
SELECT hour, new_users, CAST(sum(new_users) OVER (ORDER BY hour) AS BIGINT) AS total_users FROM h
