-- The first 100 pending call ids above '1710000000.0', ranked.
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
labelled AS (
    SELECT *, CASE WHEN speaker IN ('A', '1') THEN 'Atendente:'
                WHEN speaker IN ('B', '2') THEN 'Cliente:'
                ELSE rtrim(speaker) END AS label
    FROM staged
),
calls AS (
    SELECT callid, caller_id, transfer, status, date, queue, holdtime, duration, agente,
           min(start_time) AS start_time, max(end_time) AS end_time,
           string_agg('(' || label || ', Start: ' || CAST(start_time AS VARCHAR) || ', End: '
           || CAST(end_time AS VARCHAR) || ') ' || COALESCE(text, '') || chr(10), '' ORDER BY start_time, segment_id, '(' || label || ', Start: ' || CAST(start_time AS VARCHAR) || ', End: '
           || CAST(end_time AS VARCHAR) || ') ' || COALESCE(text, '') || chr(10)) AS text
    FROM labelled
    GROUP BY callid, caller_id, transfer, status, date, queue, holdtime, duration, agente
),
extracted AS (
    SELECT callid, requested_at, attempt, status_code, response_json,
           CASE WHEN json_valid(response_json) THEN
               CASE WHEN json_type(response_json, '$.choices[0].message.content') = 'VARCHAR'
                    THEN json_extract_string(response_json, '$.choices[0].message.content') END
           END AS content
    FROM model_replies
),
outcomes AS (
    SELECT *,
           CASE WHEN content IS NOT NULL THEN 'ok'
                WHEN response_json IS NOT NULL AND NOT json_valid(response_json) THEN 'invalid'
                WHEN status_code IS NULL OR status_code <> 200 THEN 'failed'
                ELSE 'empty' END AS outcome
    FROM extracted
),
eligible AS (
    SELECT * FROM calls WHERE status <> 'ABANDON'
),
chosen_row AS (
    SELECT callid, date, text, n_rows
    FROM (SELECT callid, date, text, count(*) OVER (PARTITION BY callid) AS n_rows,
                 row_number() OVER (PARTITION BY callid
                                    ORDER BY date, text IS NULL, text) AS rn
          FROM eligible)
    WHERE rn = 1
),
done AS (
    SELECT callid FROM call_analyses
    UNION
    SELECT callid FROM outcomes WHERE outcome = 'ok'
),
pending AS (
    SELECT callid, text FROM chosen_row
    WHERE callid NOT IN (SELECT callid FROM done)
)
SELECT callid, CAST(row_number() OVER (ORDER BY callid) AS INTEGER) AS rank
FROM (SELECT callid FROM pending WHERE callid > '1710000000.0' ORDER BY callid LIMIT 100)
