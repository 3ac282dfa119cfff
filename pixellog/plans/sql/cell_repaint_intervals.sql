, once AS (SELECT DISTINCT ts, user_id, color, x, y FROM valid),
g AS (SELECT x, y, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY x, y ORDER BY ts) AS gap FROM once)
SELECT x, y, count(gap) AS repaints, min(gap) / 1e6 AS shortest_seconds, median(gap) / 1e6 AS median_seconds
FROM g GROUP BY x, y HAVING count(gap) > 0
