-- Shared prefix: users and purchases with log time, and each purchase's
-- profile version as of its arrival (users first on ties).
WITH u AS (
    SELECT "partition", "offset", any_value("timestamp") AS ts, any_value(decode(key)) AS k, any_value(decode(value)) AS v
    FROM user_log GROUP BY "partition", "offset"
),
ut AS (SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS log_time FROM u),
p AS (
    SELECT "partition", "offset", any_value("timestamp") AS ts, any_value(decode(key)) AS k, any_value(decode(value)) AS v
    FROM purchase_log GROUP BY "partition", "offset"
),
pt AS (SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS log_time FROM p),
ev AS (
    SELECT k, log_time, 0 AS side, "partition", "offset", NULL AS v, v AS uv, true AS is_user FROM ut WHERE k IS NOT NULL
    UNION ALL
    SELECT k, log_time, 1 AS side, "partition", "offset", v, NULL AS uv, false AS is_user FROM pt WHERE k IS NOT NULL AND v IS NOT NULL
),
marked AS (
    SELECT *, max(CASE WHEN is_user THEN row_id END) OVER w AS last_user
    FROM (SELECT *, row_number() OVER (ORDER BY k, log_time, side, "partition", "offset") AS row_id FROM ev)
    WINDOW w AS (PARTITION BY k ORDER BY log_time, side, "partition", "offset" ROWS UNBOUNDED PRECEDING)
),
joined AS (
    SELECT f."partition", f."offset", f.k AS key, f.v, vu.uv, f.last_user IS NOT NULL AS seen,
           f.last_user IS NOT NULL AND vu.uv IS NOT NULL AS matched
    FROM marked f LEFT JOIN marked vu ON vu.row_id = f.last_user
    WHERE NOT f.is_user
),
parsed AS (
    SELECT *,
           CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS p_ok,
           (NOT matched) OR (CASE WHEN json_valid(uv) THEN json_type(uv) = 'OBJECT' ELSE false END) AS u_ok
    FROM joined
),
enriched AS (
    SELECT "partition", "offset", key,
           CASE WHEN p_ok AND u_ok THEN json_extract_string(v, '$.title') END AS title,
           CASE WHEN p_ok AND u_ok AND matched THEN json_extract_string(uv, '$.firstName') END AS "firstName",
           CASE WHEN p_ok AND u_ok AND matched THEN json_extract_string(uv, '$.lastName') END AS "lastName",
           p_ok AND u_ok AS ok, matched, seen
    FROM parsed
)
