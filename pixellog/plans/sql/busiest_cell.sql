, c AS (SELECT x, y, count(*) AS n FROM valid GROUP BY x, y)
SELECT (SELECT max(n) FROM c) AS max_count,
       (SELECT count(*) FROM c WHERE n = (SELECT max(n) FROM c)) AS cells_at_max
