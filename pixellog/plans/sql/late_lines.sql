, w AS (SELECT file_name, line_no, ts,
               max(ts) OVER (PARTITION BY file_name ORDER BY line_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
        FROM valid)
SELECT file_name, line_no, ts, (epoch_us(prior_max) - epoch_us(ts)) / 1e6 AS lag_seconds
FROM w WHERE ts < prior_max
