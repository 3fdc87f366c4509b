-- Exact per-day distinct buyers: the job's sketch is exact below 65,536 distinct keys a day.
WITH rec AS (
    SELECT "partition", "offset", any_value("timestamp") AS ts, any_value(decode(key)) AS k, any_value(value) AS v
    FROM purchase_log GROUP BY "partition", "offset"
),
timed AS (SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS log_time FROM rec)
SELECT CAST(timezone('UTC', log_time) AS DATE) AS day, count(*) AS purchases, count(DISTINCT k) AS buyers
FROM timed WHERE k IS NOT NULL AND v IS NOT NULL GROUP BY 1
