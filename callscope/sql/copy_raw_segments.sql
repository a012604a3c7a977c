-- Unjoined copy of the utterances of calls queued in March 2024.
WITH q AS (
    SELECT * FROM queue_calls
    WHERE "timestamp" >= TIMESTAMP '2024-03-01 00:00:00'
      AND "timestamp" < TIMESTAMP '2024-04-01 00:00:00'
)
SELECT id, uniqueid, COALESCE(speaker, 'N/A') AS speaker, "start", "end" AS end_time, text
FROM segments
WHERE uniqueid IN (SELECT callid FROM q)
