-- include _enrich.sql
SELECT "partition", "offset", key, CASE WHEN seen THEN 'deleted' ELSE 'unknown' END AS reason FROM enriched WHERE NOT matched
