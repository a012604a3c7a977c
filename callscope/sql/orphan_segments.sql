-- Transcribed calls with no queue record, with their utterance count.
SELECT uniqueid, count(*) AS n_segments
FROM segments
WHERE uniqueid NOT IN (SELECT callid FROM queue_calls)
GROUP BY uniqueid
