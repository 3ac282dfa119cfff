, c AS (SELECT hour, x, y, count(*) AS n FROM valid GROUP BY hour, x, y),
m AS (SELECT hour, max(n) AS mx FROM c GROUP BY hour)
SELECT c.hour, x, y, n AS modification_count,
       CAST(floor((1 - ln(1 + n) / ln(1 + mx)) * 255 + 1e-9) AS INTEGER) AS shade
FROM c JOIN m ON c.hour = m.hour
