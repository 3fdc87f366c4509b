-- include _tokens.sql
-- Exact distinct count: the job's sketch is exact below 65,536 distinct tokens.
SELECT count(DISTINCT token) AS distinct_words FROM tok
