-- Shared prefix: distinct transaction records, validated.  A numeric time is
-- read from the JSON text itself so that all its digits are kept (DuckDB
-- parses JSON numbers as doubles).
WITH rec AS (
    SELECT "partition", "offset", any_value("timestamp") AS ts, any_value(decode(value)) AS v
    FROM txn_log GROUP BY "partition", "offset"
),
timed AS (
    SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS log_time
    FROM rec
),
obj AS (
    SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS is_obj FROM timed WHERE v IS NOT NULL
),
fields AS (
    SELECT *,
        CASE WHEN is_obj AND json_type(v, '$.amount') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract(v, '$.amount')::VARCHAR AS BIGINT) END AS amount,
        CASE WHEN is_obj THEN json_type(v, '$.time') END AS time_type,
        CASE WHEN is_obj AND json_type(v, '$.time') = 'VARCHAR' THEN json_extract_string(v, '$.time') END AS time_text,
        CASE WHEN is_obj AND json_type(v, '$.time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN regexp_extract(v, '"time"\s*:\s*(-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?)', 1) END AS time_number,
        CASE WHEN is_obj THEN json_extract_string(v, '$.name') END AS name,
        CASE WHEN is_obj THEN json_extract_string(v, '$.uuid') END AS uuid
    FROM obj
),
timed_fields AS (
    SELECT *,
        CASE
            WHEN time_text IS NOT NULL AND regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?[Zz]')
            THEN epoch_us(try_strptime(substr(time_text, 1, 10) || ' ' || substr(time_text, 12, 8), '%Y-%m-%d %H:%M:%S'))
                 + CAST(rpad(substr(time_text, 21, greatest(length(time_text) - 21, 0)), 6, '0')[1:6] AS BIGINT)
            WHEN time_number IS NOT NULL AND NOT regexp_matches(time_number, '[eE]')
                 AND length(regexp_extract(time_number, '\.([0-9]+)', 1)) <= 9
                 AND CAST(time_number AS DECIMAL(38, 9)) BETWEEN -62135596800 AND 253402300799
            THEN CAST(floor(CAST(time_number AS DECIMAL(38, 9)) * 1000000) AS BIGINT)
            WHEN time_number IS NOT NULL AND regexp_matches(time_number, '[eE]')
            THEN CAST(floor(CAST(time_number AS DOUBLE) * 1000000) AS BIGINT)
        END AS time_us
    FROM fields
),
checked AS (
    SELECT *,
        CASE WHEN NOT is_obj THEN 'not_object' WHEN amount IS NULL THEN 'bad_amount' WHEN time_us IS NULL THEN 'bad_time' END AS reason,
        CAST(floor(time_us / 1000) AS BIGINT) AS time_ms
    FROM timed_fields
),
valid AS (
    SELECT * FROM checked WHERE reason IS NULL AND name IS NOT NULL
)
