-- include _txns.sql
, run AS (
    SELECT "partition", "offset", name, CAST(sum(amount) OVER w AS BIGINT) AS balance, count(*) OVER w AS n,
           greatest(max(time_ms) OVER w, 0) AS ms
    FROM valid WINDOW w AS (PARTITION BY name ORDER BY log_time, "partition", "offset" ROWS UNBOUNDED PRECEDING)
)
SELECT "partition", "offset", name AS key,
       '{"balance":' || balance || ',"count":' || n || ',"lastTime":"'
       || strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN ms % 1000 = 0 THEN '' ELSE '.' || lpad(CAST(ms % 1000 AS VARCHAR), 3, '0') END
       || 'Z"}' AS value
FROM run
