, hc AS (SELECT hour, color, count(*) AS modification_count FROM valid GROUP BY hour, color)
SELECT hour, color, modification_count,
       modification_count / sum(modification_count) OVER (PARTITION BY hour) AS share
FROM hc
