-- include _prefs.sql
SELECT color, CAST(sum(delta) AS BIGINT) AS count FROM deltas GROUP BY color
