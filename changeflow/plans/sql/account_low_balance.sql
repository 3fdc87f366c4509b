-- include _txns.sql
, run AS (
    SELECT name, sum(amount) OVER w AS balance, count(*) OVER w AS n
    FROM valid WINDOW w AS (PARTITION BY name ORDER BY log_time, "partition", "offset" ROWS UNBOUNDED PRECEDING)
)
SELECT name, CAST(min(balance) AS BIGINT) AS min_balance, arg_min(n, (balance, n)) AS reached_at, max(n) AS count
FROM run GROUP BY name
