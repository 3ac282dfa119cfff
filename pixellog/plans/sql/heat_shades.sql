, c AS (SELECT x, y, count(*) AS n FROM valid GROUP BY x, y),
m AS (SELECT max(n) AS mx FROM c)
SELECT x, y, n AS modification_count,
       CAST(floor((1 - ln(1 + n) / ln(1 + mx)) * 255 + 1e-9) AS INTEGER) AS shade
FROM c, m
