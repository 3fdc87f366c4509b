-- Shared prefix: all five logs as one table.
WITH logs AS (
    SELECT * FROM txn_log UNION ALL SELECT * FROM line_log UNION ALL SELECT * FROM pref_log
    UNION ALL SELECT * FROM user_log UNION ALL SELECT * FROM purchase_log
)
