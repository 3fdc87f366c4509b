-- include _enrich.sql
, days AS (SELECT "partition", "offset", CAST(timezone('UTC', log_time) AS DATE) AS day FROM pt)
SELECT day, count(*) AS purchases, count(*) FILTER (WHERE matched) AS matched
FROM enriched JOIN days USING ("partition", "offset") GROUP BY day
