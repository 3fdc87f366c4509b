-- include _users.sql
SELECT k AS key, "partition", "offset", log_time AS valid_from, next_time AS valid_to, "firstName", "lastName", ok
FROM parsed WHERE v IS NOT NULL
