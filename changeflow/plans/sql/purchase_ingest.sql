WITH rec AS (
    SELECT "partition", "offset", any_value("timestamp") AS "timestamp", any_value(decode(key)) AS key, any_value(decode(value)) AS v
    FROM purchase_log GROUP BY "partition", "offset"
),
p AS (
    SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS ok FROM rec WHERE v IS NOT NULL
)
SELECT "partition", "offset", "timestamp", key,
       CASE WHEN ok THEN json_extract_string(v, '$.title') END AS title,
       CASE WHEN ok AND json_type(v, '$.qty') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.qty')::VARCHAR AS BIGINT) END AS qty,
       ok
FROM p
