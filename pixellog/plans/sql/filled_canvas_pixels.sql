, c AS (SELECT x, y, count(*) AS n FROM valid GROUP BY x, y),
m AS (SELECT max(n) AS mx FROM c),
s AS (SELECT x, y, CAST(floor((1 - ln(1 + n) / ln(1 + mx)) * 255 + 1e-9) AS INTEGER) AS shade FROM c, m),
grid AS (SELECT CAST(i % 2000 AS INTEGER) AS x, CAST(i // 2000 AS INTEGER) AS y FROM range(4000000) r(i))
SELECT g.x, g.y, coalesce(s.shade, 255) AS r, coalesce(s.shade, 255) AS g, 255 AS b
FROM grid g LEFT JOIN s ON g.x = s.x AND g.y = s.y
