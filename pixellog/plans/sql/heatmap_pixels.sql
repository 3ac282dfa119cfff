, c AS (SELECT x, y, count(*) AS n FROM valid GROUP BY x, y),
m AS (SELECT max(n) AS mx FROM c),
s AS (SELECT x, y, CAST(floor((1 - ln(1 + n) / ln(1 + mx)) * 255 + 1e-9) AS INTEGER) AS shade FROM c, m)
SELECT x, y, shade AS r, shade AS g, 255 AS b FROM s
WHERE x BETWEEN 0 AND 1999 AND y BETWEEN 0 AND 1999
