-- include _prefs.sql
SELECT encode(color) AS key, unhex(lpad(hex(CAST(sum(delta) AS BIGINT)), 16, '0')) AS value FROM deltas GROUP BY color
