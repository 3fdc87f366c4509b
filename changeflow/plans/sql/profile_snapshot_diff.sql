-- include _users.sql
, before AS (
    SELECT k, arg_max(v, "offset") AS v_before FROM (SELECT k, "offset", coalesce(v, chr(0)) AS v FROM u WHERE log_time < TIMESTAMPTZ '2026-03-16 00:00:00+00') GROUP BY k
)
SELECT e.k AS key, e.v AS value
FROM u e LEFT JOIN before b ON b.k = e.k
WHERE e.from_end = 1 AND (CASE WHEN b.v_before = chr(0) THEN NULL ELSE b.v_before END) IS DISTINCT FROM e.v
