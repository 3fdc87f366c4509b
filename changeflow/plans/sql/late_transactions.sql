-- include _txns.sql
, prior AS (
    SELECT *, max(time_ms) OVER (PARTITION BY name ORDER BY log_time, "partition", "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_ms
    FROM valid
)
SELECT "partition", "offset", name, make_timestamptz(time_ms * 1000) AS time,
       make_timestamptz(prior_ms * 1000) AS prior_last_time, prior_ms - time_ms AS lateness_ms
FROM prior WHERE time_ms < prior_ms
