-- include _txns.sql
SELECT "partition", "offset", v AS value, reason FROM checked WHERE reason IS NOT NULL
