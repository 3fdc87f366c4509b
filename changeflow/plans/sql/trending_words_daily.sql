-- include _tokens.sql
, daily AS (SELECT CAST(timezone('UTC', log_time) AS DATE) AS day, token AS word, count(*) AS a FROM tok GROUP BY 1, 2),
days AS (SELECT day, sum(a) AS n FROM daily GROUP BY day),
counted AS (
    SELECT d.day, d.word, d.a::DOUBLE AS a, days.n::DOUBLE AS n,
           coalesce((SELECT sum(e.a) FROM daily e WHERE e.word = d.word AND e.day < d.day), 0)::DOUBLE AS b,
           (SELECT sum(e.n) FROM days e WHERE e.day < d.day)::DOUBLE AS m
    FROM daily d JOIN days ON days.day = d.day
),
scored AS (
    SELECT *, 2 * (a * ln(a / (n * (a + b) / (n + m))) + CASE WHEN b > 0 THEN b * ln(b / (m * (a + b) / (n + m))) ELSE 0 END) AS score
    FROM counted WHERE m > 0 AND a * m > b * n
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS INTEGER) AS rank, word,
       CAST(a AS BIGINT) AS count, CAST(b AS BIGINT) AS before, score
FROM scored QUALIFY rank <= 20
