-- include _enrich.sql
, final AS (
    SELECT k, arg_max(coalesce(v, chr(0)), "offset") AS uv FROM ut WHERE k IS NOT NULL GROUP BY k
),
versions AS (
    SELECT j."partition", j."offset", j.key, j.v, p.p_ok, unnest([1, 2]) AS which,
           unnest([CASE WHEN j.matched THEN j.uv END, CASE WHEN f.uv <> chr(0) THEN f.uv END]) AS uv
    FROM joined j JOIN parsed p USING ("partition", "offset") LEFT JOIN final f ON f.k = j.key
),
texts AS (
    SELECT "partition", "offset", key, which,
           CASE WHEN p_ok AND (uv IS NULL OR CASE WHEN json_valid(uv) THEN json_type(uv) = 'OBJECT' ELSE false END)
           THEN '{' || concat_ws(',',
               '"title":' || to_json(json_extract_string(v, '$.title')),
               '"firstName":' || to_json(json_extract_string(uv, '$.firstName')),
               '"lastName":' || to_json(json_extract_string(uv, '$.lastName'))) || '}' END AS value
    FROM versions
)
SELECT a."partition", a."offset", a.key, a.value AS published, b.value AS revised
FROM texts a JOIN texts b USING ("partition", "offset")
WHERE a.which = 1 AND b.which = 2 AND a.value IS DISTINCT FROM b.value
