-- include _txns.sql
, sent AS (
    SELECT name, amount, CASE WHEN json_type(v, '$.uuid') = 'VARCHAR' THEN row_number() OVER (
               PARTITION BY name, amount, time_ms, uuid, json_type(v, '$.uuid') ORDER BY "partition", "offset") > 1
           ELSE false END AS again
    FROM valid
)
SELECT name, CAST(sum(amount) AS BIGINT) AS balance, count(*) FILTER (again) AS repeats,
       CAST(coalesce(sum(amount) FILTER (again), 0) AS BIGINT) AS overcounted,
       CAST(coalesce(sum(amount) FILTER (NOT again), 0) AS BIGINT) AS corrected
FROM sent GROUP BY name
