-- include _users.sql
, days AS (
    SELECT CAST(unnest(generate_series(min(timezone('UTC', log_time))::DATE, max(timezone('UTC', log_time))::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM u
),
eod AS (
    SELECT k, CAST(timezone('UTC', log_time) AS DATE) AS day, arg_max(v IS NOT NULL, "offset") AS is_live FROM u GROUP BY 1, 2
)
SELECT d.day, count(*) FILTER (WHERE (SELECT arg_max(e.is_live, e.day) FROM eod e WHERE e.k = s.k AND e.day <= d.day)) AS live_users
FROM days d, (SELECT DISTINCT k FROM u) s
GROUP BY d.day
