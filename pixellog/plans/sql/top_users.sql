, u AS (SELECT user_id, count(*) AS modification_count FROM valid GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY modification_count DESC, user_id) AS INTEGER) AS position,
       user_id, modification_count
FROM u ORDER BY modification_count DESC, user_id LIMIT 10
