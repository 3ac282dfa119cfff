, c AS (SELECT color, count(*) AS n FROM valid GROUP BY color)
SELECT p.ord, coalesce(p.hex, c.color) AS color, p.name,
       CAST(coalesce(c.n, 0) AS BIGINT) AS modification_count
FROM palette_colors p FULL OUTER JOIN c ON p.hex = c.color
