-- include _tokens.sql
-- Final result of the stream: the same as the batch job.
SELECT token AS word, count(*) AS count FROM tok GROUP BY token
