, c AS (SELECT color, count(*) AS n FROM valid GROUP BY color),
f AS (SELECT lower(hex) AS folded, min(hex) AS hex FROM palette_colors GROUP BY 1)
SELECT c.color, c.n AS modification_count, f.hex AS case_variant_of
FROM c LEFT JOIN f ON lower(c.color) = f.folded
WHERE c.color NOT IN (SELECT hex FROM palette_colors)
