-- include _enrich.sql
SELECT 'left' AS "join", "partition", "offset", key, title, "firstName", "lastName", ok FROM enriched
UNION ALL
SELECT 'inner' AS "join", "partition", "offset", key, title, "firstName", "lastName", ok FROM enriched WHERE matched
