, h AS (SELECT hour, count(*) AS n FROM valid GROUP BY hour),
g AS (
    SELECT strftime(s, '%Y-%m-%d %H') AS hour
    FROM (SELECT date_trunc('hour', min(ts)) AS lo, date_trunc('hour', max(ts)) AS hi FROM valid) b,
         generate_series(b.lo, b.hi, INTERVAL 1 HOUR) AS gs(s)
    WHERE b.lo IS NOT NULL
)
SELECT g.hour, CAST(coalesce(h.n, 0) AS BIGINT) AS modification_count
FROM g LEFT JOIN h ON g.hour = h.hour
