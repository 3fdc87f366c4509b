-- include _txns.sql
, u AS (SELECT json_extract_string(v, '$.uuid') AS uuid FROM obj WHERE is_obj AND json_type(v, '$.uuid') = 'VARCHAR')
SELECT uuid, count(*) AS records FROM u GROUP BY uuid HAVING count(*) > 1
