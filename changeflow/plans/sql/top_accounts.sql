-- include _txns.sql
SELECT CAST(row_number() OVER (ORDER BY balance DESC, name) AS INTEGER) AS rank, name, balance
FROM (SELECT name, CAST(sum(amount) AS BIGINT) AS balance FROM valid GROUP BY name)
ORDER BY balance DESC, name LIMIT 20
