-- include _txns.sql
SELECT "partition", "offset", ts AS "timestamp", uuid, name, amount, make_timestamptz(time_us) AS time
FROM checked WHERE reason IS NULL
