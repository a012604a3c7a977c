-- Every utterance paired with every queue record of its call.
SELECT s.id, s.uniqueid, s.speaker, s."start", s."end", s.text,
       q.caller_id, q.transfer, q.status, q."timestamp", q.queue, q.holdtime, q.duration, q.agente
FROM segments s JOIN queue_calls q ON s.uniqueid = q.callid
