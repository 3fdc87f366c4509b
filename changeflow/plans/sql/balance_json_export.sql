-- include _txns.sql
SELECT name AS key,
       '{"balance":' || CAST(sum(amount) AS BIGINT) || ',"count":' || count(*) || ',"lastTime":"'
       || strftime(make_timestamp(greatest(max(time_ms), 0) * 1000), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN greatest(max(time_ms), 0) % 1000 = 0 THEN '' ELSE '.' || lpad(CAST(greatest(max(time_ms), 0) % 1000 AS VARCHAR), 3, '0') END
       || 'Z"}' AS value
FROM valid GROUP BY name
