-- include _prefs.sql
, daily AS (
    SELECT color, CAST(timezone('UTC', log_time) AS DATE) AS day, sum(delta) AS delta FROM deltas GROUP BY 1, 2
),
bounds AS (SELECT max(CAST(timezone('UTC', log_time) AS DATE)) AS last_day FROM keyed),
cal AS (
    SELECT color, CAST(unnest(generate_series(min(day), (SELECT last_day FROM bounds), INTERVAL 1 DAY)) AS DATE) AS day
    FROM daily GROUP BY color
)
SELECT c.day, c.color,
       CAST(sum(coalesce(d.delta, 0)) OVER (PARTITION BY c.color ORDER BY c.day ROWS UNBOUNDED PRECEDING) AS BIGINT) AS count
FROM cal c LEFT JOIN daily d USING (color, day)
