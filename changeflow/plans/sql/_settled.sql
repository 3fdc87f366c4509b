-- Shared prefix: purchases joined to each key's final user record.
WITH u AS (
    SELECT decode(key) AS k, arg_max(coalesce(decode(value), chr(0)), "offset") AS uv
    FROM user_log WHERE key IS NOT NULL GROUP BY 1
),
p AS (
    SELECT "partition", "offset", any_value(decode(key)) AS key, any_value(decode(value)) AS v
    FROM purchase_log GROUP BY "partition", "offset"
),
joined AS (
    SELECT p.*, CASE WHEN u.uv = chr(0) THEN NULL ELSE u.uv END AS uv
    FROM p LEFT JOIN u ON u.k = p.key WHERE p.key IS NOT NULL AND p.v IS NOT NULL
),
flags AS (
    SELECT *, uv IS NOT NULL AS matched,
           CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END
           AND (uv IS NULL OR CASE WHEN json_valid(uv) THEN json_type(uv) = 'OBJECT' ELSE false END) AS ok
    FROM joined
),
enriched AS (
    SELECT "partition", "offset", key,
           CASE WHEN ok THEN json_extract_string(v, '$.title') END AS title,
           CASE WHEN ok AND matched THEN json_extract_string(uv, '$.firstName') END AS "firstName",
           CASE WHEN ok AND matched THEN json_extract_string(uv, '$.lastName') END AS "lastName",
           ok, matched
    FROM flags
)
