-- include _logs.sql
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT (key, value, "timestamp", timestampType)) = 1 AS same
FROM logs GROUP BY topic, "partition", "offset" HAVING count(*) > 1
