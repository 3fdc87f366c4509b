SELECT key, value, "partition", "offset", "timestamp" FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS r FROM pref_log WHERE key IS NOT NULL
) WHERE r = 1
