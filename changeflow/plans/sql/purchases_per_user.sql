SELECT k AS key, count(*) AS purchases, max(ts) AS last_purchase FROM (
    SELECT "partition", "offset", any_value(decode(key)) AS k, any_value(value) AS v, any_value("timestamp") AS ts
    FROM purchase_log GROUP BY "partition", "offset"
) WHERE k IS NOT NULL AND v IS NOT NULL GROUP BY k
