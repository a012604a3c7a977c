-- Joined rows with missing hold time and offsets set to zero.
SELECT s.id, s.uniqueid, COALESCE(q.holdtime, 0) AS holdtime,
       COALESCE(s."start", 0.0) AS "start", COALESCE(s."end", 0.0) AS "end",
       q.transfer, q.agente
FROM segments s JOIN queue_calls q ON s.uniqueid = q.callid
