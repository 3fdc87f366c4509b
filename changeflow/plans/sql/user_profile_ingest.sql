-- include _users.sql
SELECT "partition", "offset", k AS key, v IS NULL AS deleted, "firstName", "lastName", ok FROM parsed
