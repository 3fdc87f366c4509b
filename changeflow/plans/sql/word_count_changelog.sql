-- include _tokens.sql
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY log_time, "partition", "offset", pos ROWS UNBOUNDED PRECEDING) AS count
FROM tok
