-- include _enrich.sql
, bought AS (
    SELECT DISTINCT k, CAST(date_trunc('week', timezone('UTC', log_time)) AS DATE) AS week FROM pt WHERE k IS NOT NULL AND v IS NOT NULL
),
firsts AS (SELECT k, min(week) AS cohort FROM bought GROUP BY k),
sizes AS (SELECT cohort, count(*) AS buyers FROM firsts GROUP BY cohort),
weeks AS (
    SELECT cohort, buyers, CAST(unnest(generate_series(cohort, (SELECT max(week) FROM bought), INTERVAL 7 DAY)) AS DATE) AS week FROM sizes
)
SELECT w.cohort, w.week, w.buyers,
       (SELECT count(*) FROM bought b JOIN firsts f ON f.k = b.k WHERE f.cohort = w.cohort AND b.week = w.week) AS active
FROM weeks w
