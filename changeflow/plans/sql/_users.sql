-- Shared prefix: distinct user records with a key, their log time, and whether
-- each value is a well-formed JSON object.
WITH rec AS (
    SELECT "partition", "offset", any_value("timestamp") AS ts, any_value(decode(key)) AS k, any_value(decode(value)) AS v
    FROM user_log GROUP BY "partition", "offset"
),
timed AS (
    SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS log_time FROM rec
),
u AS (
    SELECT *, CASE WHEN v IS NULL THEN true WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS ok,
           row_number() OVER (PARTITION BY k ORDER BY "offset" DESC) AS from_end,
           lead(log_time) OVER (PARTITION BY k ORDER BY "offset") AS next_time
    FROM timed WHERE k IS NOT NULL
),
parsed AS (
    SELECT *, CASE WHEN ok AND v IS NOT NULL THEN json_extract_string(v, '$.firstName') END AS "firstName",
              CASE WHEN ok AND v IS NOT NULL THEN json_extract_string(v, '$.lastName') END AS "lastName"
    FROM u
)
