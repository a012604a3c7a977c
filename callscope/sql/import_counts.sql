-- Per call date: queue rows, joined, staged and rejected rows of the March import.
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
per_queue AS (
    SELECT CAST("timestamp" AS DATE) AS date, count(*) AS queue_rows FROM q GROUP BY 1
),
per_joined AS (
    SELECT date, count(*) AS joined_rows,
           count(*) FILTER (WHERE len(reasons) = 0) AS staged_rows,
           count(*) FILTER (WHERE len(reasons) > 0) AS rejected_rows
    FROM checked GROUP BY date
)
SELECT p.date, p.queue_rows, COALESCE(j.joined_rows, 0) AS joined_rows,
       COALESCE(j.staged_rows, 0) AS staged_rows, COALESCE(j.rejected_rows, 0) AS rejected_rows
FROM per_queue p LEFT JOIN per_joined j ON p.date = j.date
