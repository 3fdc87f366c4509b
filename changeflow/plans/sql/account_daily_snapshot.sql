-- include _txns.sql
, run AS (
    SELECT name, CAST(timezone('UTC', log_time) AS DATE) AS day, log_time, "partition", "offset",
           CAST(sum(amount) OVER w AS BIGINT) AS balance, count(*) OVER w AS count, max(time_ms) OVER w AS ms
    FROM valid WINDOW w AS (PARTITION BY name ORDER BY log_time, "partition", "offset" ROWS UNBOUNDED PRECEDING)
)
SELECT name, day, arg_max(balance, (log_time, "partition", "offset")) AS balance,
       arg_max(count, (log_time, "partition", "offset")) AS count,
       make_timestamptz(greatest(arg_max(ms, (log_time, "partition", "offset")), 0) * 1000) AS "lastTime"
FROM run GROUP BY name, day
