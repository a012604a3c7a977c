-- Pairs of calls of one analyst whose talks share time, by trying every pair.
WITH talks AS (
    SELECT a.id AS analyst_id, callid, "timestamp" + to_seconds(coalesce(holdtime, 0)) AS t0,
           "timestamp" + to_seconds(coalesce(holdtime, 0)::BIGINT + duration) AS t1
    FROM queue_calls q JOIN analysts a ON right(agente, 3) = CAST(a.id AS VARCHAR)
    WHERE duration > 0
    QUALIFY row_number() OVER (PARTITION BY a.id, callid ORDER BY t0, t1 DESC) = 1
)
SELECT a.analyst_id, a.callid AS callid_a, b.callid AS callid_b,
       epoch(least(a.t1, b.t1)) - epoch(greatest(a.t0, b.t0)) AS shared_s
FROM talks a JOIN talks b ON a.analyst_id = b.analyst_id AND a.callid < b.callid AND a.t0 < b.t1 AND b.t0 < a.t1
