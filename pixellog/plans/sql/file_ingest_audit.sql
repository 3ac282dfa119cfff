, tot AS (SELECT file_name, count(*) AS total_lines FROM placement_lines GROUP BY file_name),
st AS (SELECT file_name, sum(CASE WHEN valid THEN 1 ELSE 0 END) AS valid_lines,
              sum(CASE WHEN valid THEN 0 ELSE 1 END) AS invalid_lines
       FROM parsed GROUP BY file_name),
rep AS (SELECT file_name, sum(n - 1) AS repeated_lines
        FROM (SELECT file_name, line, count(*) AS n FROM parsed WHERE valid GROUP BY file_name, line)
        GROUP BY file_name)
SELECT tot.file_name, tot.total_lines,
       CAST(tot.total_lines - coalesce(st.valid_lines, 0) - coalesce(st.invalid_lines, 0) AS BIGINT) AS header_lines,
       CAST(coalesce(st.valid_lines, 0) AS BIGINT) AS valid_lines,
       CAST(coalesce(st.invalid_lines, 0) AS BIGINT) AS invalid_lines,
       CAST(coalesce(rep.repeated_lines, 0) AS BIGINT) AS repeated_lines,
       tot.file_name IN (SELECT file_name FROM loaded_files) AS registered
FROM tot LEFT JOIN st ON tot.file_name = st.file_name LEFT JOIN rep ON tot.file_name = rep.file_name
