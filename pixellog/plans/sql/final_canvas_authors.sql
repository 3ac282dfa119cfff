, c AS (SELECT * FROM valid WHERE x BETWEEN 0 AND 1999 AND y BETWEEN 0 AND 1999),
r AS (SELECT user_id, row_number() OVER (PARTITION BY x, y ORDER BY ts DESC, color, user_id) AS rn FROM c),
s AS (SELECT user_id, count(*) AS n FROM r WHERE rn = 1 GROUP BY user_id)
SELECT user_id, count(DISTINCT (x, y)) AS painted_cells, coalesce(any_value(s.n), 0) AS surviving_cells
FROM c LEFT JOIN s USING (user_id) GROUP BY user_id
