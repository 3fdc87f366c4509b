-- include _tokens.sql
, counts AS (SELECT token AS word, count(*) AS count FROM tok GROUP BY token)
SELECT word, count FROM counts WHERE count * 500 >= (SELECT sum(count) FROM counts)
