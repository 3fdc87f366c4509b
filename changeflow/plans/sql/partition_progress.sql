-- include _logs.sql
SELECT topic, "partition", count(DISTINCT "offset") AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") + 1 AS next_offset, max("timestamp") AS max_timestamp
FROM logs GROUP BY topic, "partition"
