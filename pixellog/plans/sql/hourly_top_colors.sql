, hc AS (SELECT hour, color, count(*) AS modification_count FROM valid GROUP BY hour, color),
r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY modification_count DESC, color) AS rank FROM hc)
SELECT hour, CAST(rank AS INTEGER) AS rank, color, modification_count FROM r WHERE rank <= 3
