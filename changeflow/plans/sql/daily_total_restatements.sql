-- include _txns.sql
, dated AS (
    SELECT name, amount, CAST(make_timestamptz(time_ms * 1000) AT TIME ZONE 'UTC' AS DATE) AS day,
           CAST(timezone('UTC', log_time) AS DATE) AS arrived
    FROM valid
)
SELECT name, day, CAST(coalesce(sum(amount) FILTER (arrived <= day), 0) AS BIGINT) AS reported,
       count(*) FILTER (arrived > day) AS late_count, CAST(sum(amount) FILTER (arrived > day) AS BIGINT) AS late_amount,
       CAST(sum(amount) AS BIGINT) AS restated, max(arrived) FILTER (arrived > day) AS settled
FROM dated GROUP BY name, day HAVING count(*) FILTER (arrived > day) > 0
