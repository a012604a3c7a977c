-- Per problem type, the day that parts March 2024 best into two rates of calls a day, from trying every split.
WITH typed AS (
    SELECT DISTINCT callid, t.name AS tipo_problema
    FROM call_analyses
    JOIN (VALUES ('Cadastro'), ('Configuração'), ('Erro de Sistema'), ('Processo')) t(name)
      ON lower(t.name) = lower(trim(tipo_problema, E' \t\n\r'))
),
seen AS (
    SELECT tipo_problema, CAST(min("timestamp") AS DATE) AS day
    FROM typed JOIN queue_calls USING (callid)
    WHERE "timestamp" >= TIMESTAMP '2024-03-01' AND "timestamp" < TIMESTAMP '2024-04-01'
    GROUP BY tipo_problema, callid
),
splits AS (
    SELECT tipo_problema, DATE '2024-03-01' + CAST(m AS INTEGER) AS first_day, m, 31 - m AS n,
           count(*) FILTER (day < DATE '2024-03-01' + CAST(m AS INTEGER)) AS a,
           count(*) FILTER (day >= DATE '2024-03-01' + CAST(m AS INTEGER)) AS b
    FROM seen, range(7, 25) r(m)
    GROUP BY tipo_problema, m
),
scored AS (
    SELECT *, round(2 * (CASE WHEN a > 0 THEN a * ln(a / m) ELSE 0 END + CASE WHEN b > 0 THEN b * ln(b / n) ELSE 0 END
                         - (a + b) * ln((a + b) / 31)), 6) AS score
    FROM splits
)
SELECT tipo_problema, first_day, a / m AS calls_before, b / n AS calls_after, score, score >= 12 AS changed
FROM scored QUALIFY row_number() OVER (PARTITION BY tipo_problema ORDER BY score DESC, first_day) = 1
