, h AS (SELECT x, y, color, count(*) AS n FROM valid GROUP BY x, y, color),
t AS (SELECT *, max(n) OVER (PARTITION BY x, y) AS top FROM h)
SELECT x, y, max(top) AS top_count, count(*) AS tied_colors, min(color) AS winner
FROM t WHERE n = top GROUP BY x, y HAVING count(*) >= 2
