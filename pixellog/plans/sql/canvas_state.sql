, r AS (SELECT x, y, color, ts, row_number() OVER (PARTITION BY x, y ORDER BY ts DESC, color) AS rn
        FROM valid WHERE x BETWEEN 0 AND 1999 AND y BETWEEN 0 AND 1999)
SELECT x, y, color, ts AS last_ts FROM r WHERE rn = 1
