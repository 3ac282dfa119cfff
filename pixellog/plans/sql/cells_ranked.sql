, c AS (SELECT x, y, count(*) AS modification_count FROM valid GROUP BY x, y)
SELECT row_number() OVER (ORDER BY modification_count DESC, x, y) AS position, x, y, modification_count FROM c
