-- Call ids with several queue records, distinct records and distinct call groups.
SELECT callid, count(*) AS n_rows,
       count(DISTINCT (callid, caller_id, transfer, status, "timestamp", queue, position,
                       original_position, key_pressed, holdtime, duration, agente)) AS n_distinct,
       count(DISTINCT (callid, caller_id, transfer, status, CAST("timestamp" AS DATE), queue,
                       holdtime, duration, agente)) AS n_groups
FROM queue_calls
GROUP BY callid
HAVING count(*) >= 2
