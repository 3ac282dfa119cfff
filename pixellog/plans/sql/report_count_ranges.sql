, cc AS (SELECT color, count(*) AS n FROM valid GROUP BY color),
hc AS (SELECT hour, count(*) AS n FROM valid GROUP BY hour),
uc AS (SELECT user_id, count(*) AS n FROM valid GROUP BY user_id),
top AS (SELECT n FROM uc ORDER BY n DESC, user_id LIMIT 10),
r AS (
    SELECT 'color' AS report, min(n) AS lo, max(n) AS hi FROM cc
    UNION ALL SELECT 'hour', min(n), max(n) FROM hc
    UNION ALL SELECT 'user', min(n), max(n) FROM top
)
SELECT report, lo AS min_count, hi AS max_count, lo * 0.9::DOUBLE AS axis_low, hi * 1.1::DOUBLE AS axis_high FROM r
