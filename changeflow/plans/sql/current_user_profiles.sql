-- include _users.sql
SELECT k AS key, "firstName", "lastName", ok FROM parsed WHERE from_end = 1 AND v IS NOT NULL
