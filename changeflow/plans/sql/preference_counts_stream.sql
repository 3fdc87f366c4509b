-- include _prefs.sql
-- Final result of the stream: the same as the batch job.
SELECT color, CAST(sum(delta) AS BIGINT) AS count FROM deltas GROUP BY color
