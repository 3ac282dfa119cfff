, cu AS (SELECT color, user_id, count(*) AS modification_count FROM valid GROUP BY color, user_id),
r AS (SELECT *, row_number() OVER (PARTITION BY color ORDER BY modification_count DESC, user_id) AS position FROM cu)
SELECT color, CAST(position AS INTEGER) AS position, user_id, modification_count FROM r WHERE position <= 10
