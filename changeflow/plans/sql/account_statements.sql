-- include _txns.sql
, dated AS (
    SELECT name, amount, CAST(date_trunc('week', timezone('UTC', log_time)) AS DATE) AS week FROM valid
),
accounts AS (SELECT name, min(week) AS first FROM dated GROUP BY name),
weeks AS (
    SELECT name, CAST(unnest(generate_series(first, (SELECT max(week) FROM dated), INTERVAL 7 DAY)) AS DATE) AS week FROM accounts
)
SELECT w.name, w.week,
       CAST(coalesce(sum(d.amount) FILTER (d.week < w.week), 0) AS BIGINT) AS opening,
       CAST(coalesce(sum(d.amount) FILTER (d.week = w.week AND d.amount > 0), 0) AS BIGINT) AS credits,
       CAST(coalesce(sum(d.amount) FILTER (d.week = w.week AND d.amount < 0), 0) AS BIGINT) AS debits,
       CAST(coalesce(sum(d.amount), 0) AS BIGINT) AS closing,
       count(*) FILTER (d.week = w.week) AS count
FROM weeks w JOIN dated d ON d.name = w.name AND d.week <= w.week
GROUP BY w.name, w.week
