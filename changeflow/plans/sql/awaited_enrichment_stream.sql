-- include _enrich.sql
, held AS (
    SELECT j."partition", j."offset", j.key, j.v, j.p_ok, pt.log_time
    FROM parsed j JOIN pt ON pt."partition" = j."partition" AND pt."offset" = j."offset" WHERE NOT matched
),
profiles AS (
    SELECT h."partition", h."offset", min(ut.log_time) AS released, first(ut.v ORDER BY ut.log_time, ut."partition", ut."offset") AS uv
    FROM held h JOIN ut ON ut.k = h.key AND ut.v IS NOT NULL AND ut.log_time > h.log_time GROUP BY 1, 2
),
checked AS (
    SELECT h.*, r.released, r.uv,
           p_ok AND (r.uv IS NULL OR CASE WHEN json_valid(r.uv) THEN json_type(r.uv) = 'OBJECT' ELSE false END) AS ok
    FROM held h LEFT JOIN profiles r ON r."partition" = h."partition" AND r."offset" = h."offset"
)
SELECT "partition", "offset", key, released,
       CASE WHEN ok THEN json_extract_string(v, '$.title') END AS title,
       CASE WHEN ok THEN json_extract_string(uv, '$.firstName') END AS "firstName",
       CASE WHEN ok THEN json_extract_string(uv, '$.lastName') END AS "lastName", ok
FROM checked
