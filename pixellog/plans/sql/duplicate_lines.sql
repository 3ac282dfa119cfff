, d AS (SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files
        FROM parsed WHERE valid GROUP BY line)
SELECT line, copies, files FROM d WHERE copies >= 2
