, w AS (SELECT hour, x, y, color,
               row_number() OVER (PARTITION BY hour, x, y ORDER BY ts DESC, color) AS rn
        FROM valid WHERE x BETWEEN 0 AND 1999 AND y BETWEEN 0 AND 1999),
e AS (SELECT hour, x, y, color, lag(color) OVER (PARTITION BY x, y ORDER BY hour) AS before
      FROM w WHERE rn = 1)
SELECT hour, x, y, color FROM e WHERE before IS NULL OR before <> color
