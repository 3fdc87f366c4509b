-- include _txns.sql
SELECT name, CAST(make_timestamptz(time_ms * 1000) AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(sum(amount) AS BIGINT) AS amount, count(*) AS count
FROM valid GROUP BY 1, 2
