-- Last three characters of each agent dial string.
SELECT DISTINCT agente, right(agente, 3) AS extension
FROM queue_calls
WHERE agente IS NOT NULL
