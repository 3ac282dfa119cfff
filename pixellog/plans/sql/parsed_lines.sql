-- Shared prefix: the raw log without header lines, parsed into typed fields.
-- CTEs: heads (first line per file), kept (non-header lines), parsed (typed
-- fields, valid flag and first failing reason), valid (valid placements).
WITH heads AS (
    SELECT file_name, line AS head FROM placement_lines WHERE line_no = 1
),
kept AS (
    SELECT l.file_name, l.line_no, l.line
    FROM placement_lines l
    WHERE NOT EXISTS (
        SELECT 1 FROM heads h WHERE h.file_name = l.file_name AND h.head = l.line
    )
),
tok AS (
    SELECT file_name, line_no, line,
           string_split(replace(line, '"', ''), ',') AS t
    FROM kept
),
fields AS (
    SELECT file_name, line_no, line, len(t) >= 5 AS enough,
           CASE WHEN len(t) >= 5 AND regexp_full_match(t[1],
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})? (UTC|GMT)')
                THEN TRY_CAST(left(t[1], length(t[1]) - 4) AS TIMESTAMP) END AS ts,
           CASE WHEN len(t) >= 5 THEN t[2] END AS user_id,
           CASE WHEN len(t) >= 5 AND regexp_full_match(t[3], '#[0-9A-Fa-f]{6}')
                THEN t[3] END AS color,
           CASE WHEN len(t) >= 5 AND regexp_full_match(t[4], '[ \t\r]*[+-]?[0-9]+[ \t\r]*')
                THEN TRY_CAST(regexp_extract(t[4], '([+-]?[0-9]+)', 1) AS INTEGER) END AS x,
           CASE WHEN len(t) >= 5 AND regexp_full_match(t[5], '[ \t\r]*[+-]?[0-9]+[ \t\r]*')
                THEN TRY_CAST(regexp_extract(t[5], '([+-]?[0-9]+)', 1) AS INTEGER) END AS y
    FROM tok
),
parsed AS (
    SELECT *,
           CASE WHEN NOT enough THEN 'fields'
                WHEN ts IS NULL THEN 'time'
                WHEN color IS NULL THEN 'color'
                WHEN x IS NULL OR y IS NULL THEN 'coordinate' END AS reason,
           (enough AND ts IS NOT NULL AND color IS NOT NULL
            AND x IS NOT NULL AND y IS NOT NULL) AS valid
    FROM fields
),
valid AS (
    SELECT file_name, line_no, ts, user_id, color, x, y,
           strftime(ts, '%Y-%m-%d %H') AS hour
    FROM parsed WHERE valid
)
