, h AS (SELECT x, y, color, count(*) AS n FROM valid GROUP BY x, y, color),
r AS (SELECT *, row_number() OVER (PARTITION BY x, y ORDER BY n DESC, color) AS rn FROM h)
SELECT x, y, color, n AS modification_count FROM r WHERE rn = 1
