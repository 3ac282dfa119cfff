, r AS (SELECT x, y, color, ts, row_number() OVER (PARTITION BY x, y ORDER BY ts DESC, color) AS rn
        FROM valid WHERE x BETWEEN 0 AND 1999 AND y BETWEEN 0 AND 1999)
SELECT x, y, color,
       CAST(('0x' || substr(color, 2, 2))::INTEGER AS INTEGER) AS r,
       CAST(('0x' || substr(color, 4, 2))::INTEGER AS INTEGER) AS g,
       CAST(('0x' || substr(color, 6, 2))::INTEGER AS INTEGER) AS b
FROM r WHERE rn = 1
