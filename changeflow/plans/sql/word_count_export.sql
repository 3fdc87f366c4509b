-- include _tokens.sql
SELECT encode(token) AS key, unhex(lpad(hex(count(*)), 16, '0')) AS value FROM tok GROUP BY token
