WITH deleted AS (
    SELECT key, max("offset") AS last FROM user_log WHERE key IS NOT NULL
    GROUP BY key HAVING arg_max(value IS NULL, "offset")
)
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM user_log u
WHERE NOT EXISTS (SELECT 1 FROM deleted d WHERE d.key = u.key AND d.last <> u."offset")
UNION ALL
SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM purchase_log p
WHERE NOT EXISTS (SELECT 1 FROM deleted d WHERE d.key = p.key)
