-- include _tokens.sql
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT token AS word, count(*) AS count FROM tok GROUP BY token)
ORDER BY count DESC, word LIMIT 100
