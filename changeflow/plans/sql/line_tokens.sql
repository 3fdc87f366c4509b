-- include _tokens.sql
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, token FROM tok
