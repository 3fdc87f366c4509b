-- include _enrich.sql
SELECT "partition", "offset", key, title, "firstName", "lastName", ok FROM enriched WHERE matched
