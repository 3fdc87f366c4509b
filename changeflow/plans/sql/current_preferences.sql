-- include _prefs.sql
SELECT k AS "user", v AS color FROM keyed WHERE from_end = 1 AND v IS NOT NULL
