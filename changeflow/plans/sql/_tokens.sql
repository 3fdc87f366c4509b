-- Shared prefix: distinct line records and their lower-cased tokens.
-- Lower-casing applies the final-sigma rule and maps U+0130 to "i̇" first,
-- which gives full Unicode case mapping for these texts.
WITH rec AS (
    SELECT "partition", "offset", any_value("timestamp") AS ts, any_value(decode(value)) AS v
    FROM line_log GROUP BY "partition", "offset"
),
timed AS (
    SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS log_time FROM rec
),
norm AS (
    SELECT "partition", "offset", log_time,
           lower(replace(regexp_replace(v, '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g'), 'İ', 'i̇')) AS v
    FROM timed WHERE v IS NOT NULL
),
split AS (
    SELECT "partition", "offset", log_time,
           CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(v, ' '), ' ') END AS toks
    FROM norm
),
tok AS (
    SELECT "partition", "offset", log_time, unnest(toks) AS token, generate_subscripts(toks, 1) - 1 AS pos FROM split
)
