-- Queue calls of March 2024 with no utterance, and their statuses.
WITH q AS (
    SELECT * FROM queue_calls
    WHERE "timestamp" >= TIMESTAMP '2024-03-01 00:00:00'
      AND "timestamp" < TIMESTAMP '2024-04-01 00:00:00'
)
SELECT callid, list_sort(list_distinct(list(status))) AS statuses
FROM q
WHERE callid NOT IN (SELECT uniqueid FROM segments)
GROUP BY callid
