-- Every stored analysis with call date, duration, analyst and team, under display headers.
WITH q AS (
    SELECT * FROM queue_calls
    WHERE "timestamp" >= TIMESTAMP '2024-03-01 00:00:00'
      AND "timestamp" < TIMESTAMP '2024-04-01 00:00:00'
),
joined AS (
    SELECT s.id AS segment_id, s.uniqueid AS callid, q.caller_id, q.transfer, q.status,
           CAST(q."timestamp" AS DATE) AS date, q.queue, COALESCE(q.holdtime, 0) AS holdtime,
           q.duration, q.agente, s.speaker,
           COALESCE(s."start", 0.0) AS start_s, COALESCE(s."end", 0.0) AS end_s, s.text
    FROM segments s JOIN q ON s.uniqueid = q.callid
),
truncated AS (
    SELECT *,
           CASE WHEN isfinite(start_s) AND trunc(start_s) BETWEEN -2147483648 AND 2147483647
                THEN CAST(trunc(start_s) AS INTEGER) END AS start_time,
           CASE WHEN isfinite(end_s) AND trunc(end_s) BETWEEN -2147483648 AND 2147483647
                THEN CAST(trunc(end_s) AS INTEGER) END AS end_time
    FROM joined
),
checked AS (
    SELECT *, list_filter([
        CASE WHEN length(callid) > 32 THEN 'callid' END,
        CASE WHEN caller_id IS NULL OR length(caller_id) > 30 THEN 'caller_id' END,
        CASE WHEN length(transfer) > 30 THEN 'transfer' END,
        CASE WHEN status IS NULL OR length(status) > 30 THEN 'status' END,
        CASE WHEN queue IS NULL OR length(queue) > 25 THEN 'queue' END,
        CASE WHEN duration IS NULL THEN 'duration' END,
        CASE WHEN length(agente) > 30 THEN 'agente' END,
        CASE WHEN length(speaker) > 1 THEN 'speaker' END,
        CASE WHEN start_time IS NULL THEN 'start_time' END,
        CASE WHEN end_time IS NULL THEN 'end_time' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM truncated
),
staged AS (
    SELECT segment_id, callid, caller_id, transfer, status, date, queue, holdtime, duration,
           agente, speaker, start_time, end_time, text
    FROM checked
    WHERE len(reasons) = 0 AND date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
),
calls AS (
    SELECT DISTINCT callid, caller_id, transfer, status, date, queue, holdtime, duration, agente FROM staged
),
analyst AS (
    SELECT id AS analyst_id, name AS analyst_name, team AS analyst_team,
           CAST(id AS VARCHAR) AS id_text
    FROM analysts
),
team AS (
    SELECT team AS team_name, CAST(id AS VARCHAR) AS team_text FROM teams
),
report AS (
    SELECT c.date AS data, a.analyst_name AS analista, t.team_name AS equipe,
           x.descricao_problema AS desc_problema, x.descricao_solucao AS desc_solucao,
           c.duration AS tempo_total, x.tempo_gasto_etapas AS tempo_etapas,
           x.tipo_problema AS tipo, CAST(NULL AS VARCHAR) AS nota1, CAST(NULL AS VARCHAR) AS nota2,
           x.sugestao_feedback, x.problema_resolvido, x.callid AS id
    FROM call_analyses x
    LEFT JOIN calls c ON x.callid = c.callid
    LEFT JOIN analyst a ON right(c.agente, 3) = a.id_text
    LEFT JOIN team t ON a.analyst_team = t.team_text
)
SELECT data AS "Data",
       analista AS "Analista",
       equipe AS "Equipe",
       desc_problema AS "Desc. Problema",
       desc_solucao AS "Desc. Solução",
       tempo_total AS "Tempo Total",
       tempo_etapas AS "Tempo Etapas",
       tipo AS "Tipo",
       nota1 AS "Nota1",
       nota2 AS "Nota2",
       sugestao_feedback AS "Sugestão/Feedback",
       problema_resolvido AS "Problema resolvido",
       id AS "ID"
FROM report
ORDER BY data NULLS LAST, id NULLS LAST
