WITH rec AS (
    SELECT "partition", "offset", any_value(decode(key)) AS key, any_value(decode(value)) AS v
    FROM purchase_log GROUP BY "partition", "offset"
),
t AS (
    SELECT key, json_extract_string(v, '$.title') AS title FROM rec
    WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.title') = 'VARCHAR'
)
SELECT title, count(*) AS purchases, count(DISTINCT key) AS buyers FROM t GROUP BY title
