-- include _prefs.sql
SELECT color, CAST(sum(delta) AS BIGINT) AS count FROM deltas
WHERE log_time < TIMESTAMPTZ '2026-03-16 00:00:00+00' GROUP BY color
