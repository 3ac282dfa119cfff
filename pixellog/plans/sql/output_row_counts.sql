, cc AS (SELECT DISTINCT color FROM valid),
hc AS (SELECT DISTINCT hour FROM valid),
uc AS (SELECT DISTINCT user_id FROM valid),
cells AS (SELECT DISTINCT x, y FROM valid WHERE x BETWEEN 0 AND 1999 AND y BETWEEN 0 AND 1999)
SELECT 'modification-count-by-color' AS output, (SELECT count(*) FROM cc) AS rows
UNION ALL SELECT 'modification-count-by-hours', (SELECT count(*) FROM hc)
UNION ALL SELECT 'modification-count-by-user', least((SELECT count(*) FROM uc), 10)
UNION ALL SELECT 'modification-count-by-coordinate.png', (SELECT count(*) FROM cells)
UNION ALL SELECT 'most-placed-color-by-coordinate.png', (SELECT count(*) FROM cells)
