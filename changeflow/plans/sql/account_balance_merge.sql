-- include _txns.sql
SELECT name, CAST(sum(amount) AS BIGINT) AS balance, count(*) AS count,
       make_timestamptz(greatest(max(time_ms), 0) * 1000) AS "lastTime"
FROM valid GROUP BY name
