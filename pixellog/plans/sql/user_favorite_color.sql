, uc AS (SELECT user_id, color, count(*) AS n FROM valid GROUP BY user_id, color),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, color) AS rn,
             sum(n) OVER (PARTITION BY user_id) AS total FROM uc)
SELECT user_id, color, n AS color_count, CAST(total AS BIGINT) AS modification_count FROM r WHERE rn = 1
