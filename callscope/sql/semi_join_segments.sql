-- Utterances whose call has a queue record from 2024-03-05 to 2024-03-20.
WITH q AS (
    SELECT * FROM queue_calls
    WHERE "timestamp" >= TIMESTAMP '2024-03-05 00:00:00'
      AND "timestamp" < TIMESTAMP '2024-03-21 00:00:00'
)
SELECT id, uniqueid, speaker, "start", "end", text
FROM segments
WHERE uniqueid IN (SELECT callid FROM q)
