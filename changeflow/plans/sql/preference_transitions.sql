-- include _prefs.sql
SELECT old AS from_color, v AS to_color, count(*) AS transitions FROM keyed WHERE old IS DISTINCT FROM v GROUP BY 1, 2
