-- include _prefs.sql
SELECT "partition", "offset", CAST(step AS INTEGER) AS step, color, CAST(delta AS BIGINT) AS delta FROM deltas
