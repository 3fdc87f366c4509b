-- include _tokens.sql
SELECT CAST(timezone('UTC', log_time) AS DATE) AS day, token AS word, count(*) AS count FROM tok GROUP BY 1, 2
