-- include _prefs.sql
SELECT "partition", "offset", CAST(step AS INTEGER) AS step, color,
       CAST(sum(delta) OVER (PARTITION BY color ORDER BY log_time, "partition", "offset", step ROWS UNBOUNDED PRECEDING) AS BIGINT) AS count
FROM deltas
