-- include _tokens.sql
SELECT token AS word, count(*) AS count FROM tok GROUP BY token
