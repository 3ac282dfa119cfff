, once AS (SELECT DISTINCT ts, user_id, color, x, y FROM valid),
g AS (SELECT user_id, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM once)
SELECT user_id, count(*) AS placements, count(*) FILTER (gap < 300000000) AS early_placements,
       min(gap) / 1e6 AS shortest_gap_seconds
FROM g GROUP BY user_id HAVING early_placements > 0
