-- include _logs.sql
SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp",
       any_value(decode(key)) AS key, any_value(decode(value)) AS value
FROM logs GROUP BY topic, "partition", "offset"
