, cc AS (SELECT color AS key, count(*) AS n FROM valid GROUP BY color),
hc AS (SELECT hour AS key, count(*) AS n FROM valid GROUP BY hour),
uc AS (SELECT user_id AS key, count(*) AS n FROM valid GROUP BY user_id)
SELECT 'color' AS report, CAST(row_number() OVER (ORDER BY n DESC, key) AS INTEGER) AS position, key, n AS modification_count FROM cc
UNION ALL
SELECT 'hour', CAST(row_number() OVER (ORDER BY key) AS INTEGER), key, n FROM hc
UNION ALL
SELECT * FROM (SELECT 'user', CAST(row_number() OVER (ORDER BY n DESC, key) AS INTEGER) AS position, key, n FROM uc) WHERE position <= 10
