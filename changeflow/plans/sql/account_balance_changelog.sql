-- include _txns.sql
SELECT "partition", "offset", name,
       CAST(sum(amount) OVER w AS BIGINT) AS balance, count(*) OVER w AS count,
       make_timestamptz(greatest(max(time_ms) OVER w, 0) * 1000) AS "lastTime"
FROM valid
WINDOW w AS (PARTITION BY name ORDER BY log_time, "partition", "offset" ROWS UNBOUNDED PRECEDING)
