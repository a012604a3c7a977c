-- Per call date, eligible calls stored, answered with a usable reply only, and pending.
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
eligible AS (
    SELECT callid, min(date) AS date FROM calls WHERE status <> 'ABANDON' GROUP BY callid
),
extracted AS (
    SELECT callid, status_code, response_json,
           CASE WHEN json_valid(response_json) THEN
               CASE WHEN json_type(response_json, '$.choices[0].message.content') = 'VARCHAR'
                    THEN json_extract_string(response_json, '$.choices[0].message.content') END
           END AS content
    FROM model_replies
),
flags AS (
    SELECT e.date,
           e.callid IN (SELECT callid FROM call_analyses) AS stored,
           e.callid IN (SELECT callid FROM extracted WHERE content IS NOT NULL) AS replied
    FROM eligible e
)
SELECT date,
       count(*) AS eligible_calls,
       count(*) FILTER (WHERE stored) AS stored_calls,
       count(*) FILTER (WHERE NOT stored AND replied) AS replied_calls,
       count(*) FILTER (WHERE NOT stored AND NOT replied) AS pending_calls
FROM flags
GROUP BY date
