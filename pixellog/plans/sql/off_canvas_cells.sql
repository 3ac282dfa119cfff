SELECT x, y, count(*) AS modification_count FROM valid
WHERE NOT (x BETWEEN 0 AND 1999 AND y BETWEEN 0 AND 1999) GROUP BY x, y
