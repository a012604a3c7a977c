-- Per call with a queue record and a usable reply: wait from its earliest queue entry to its earliest usable reply.
WITH queued AS (
    SELECT callid, min("timestamp") AS queued_at FROM queue_calls GROUP BY callid
),
extracted AS (
    SELECT callid, requested_at, attempt,
           CASE WHEN json_valid(response_json) THEN
               CASE WHEN json_type(response_json, '$.choices[0].message.content') = 'VARCHAR'
                    THEN json_extract_string(response_json, '$.choices[0].message.content') END
           END AS content
    FROM model_replies
),
first_ok AS (
    SELECT callid, requested_at, attempt
    FROM (SELECT callid, requested_at, attempt,
                 row_number() OVER (PARTITION BY callid ORDER BY requested_at, attempt) AS rn
          FROM extracted WHERE content IS NOT NULL)
    WHERE rn = 1
)
SELECT q.callid,
       CAST(q.queued_at AS DATE) AS date,
       q.queued_at,
       f.requested_at AS first_reply_at,
       f.attempt AS reply_attempt,
       CAST(date_diff('microsecond', q.queued_at, f.requested_at) AS DOUBLE) / 1000000 AS latency_seconds
FROM queued q JOIN first_ok f ON q.callid = f.callid
