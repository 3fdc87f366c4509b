-- Shared prefix: distinct preference records with a key, the state before each.
WITH rec AS (
    SELECT "partition", "offset", any_value("timestamp") AS ts, any_value(decode(key)) AS k, any_value(decode(value)) AS v
    FROM pref_log GROUP BY "partition", "offset"
),
timed AS (
    SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS log_time FROM rec
),
keyed AS (
    SELECT *, lag(v) OVER (PARTITION BY k ORDER BY "offset") AS old,
           row_number() OVER (PARTITION BY k ORDER BY "offset" DESC) AS from_end
    FROM timed WHERE k IS NOT NULL
),
deltas AS (
    SELECT "partition", "offset", log_time, 0 AS step, old AS color, -1 AS delta FROM keyed
    WHERE old IS NOT NULL AND old IS DISTINCT FROM v
    UNION ALL
    SELECT "partition", "offset", log_time, 1 AS step, v AS color, CASE WHEN old IS DISTINCT FROM v THEN 1 ELSE 0 END AS delta
    FROM keyed WHERE v IS NOT NULL
)
