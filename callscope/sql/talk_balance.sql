-- Time between neighbouring starts and ends of a call, and who speaks in it.
WITH spoken AS (
    SELECT uniqueid, speaker, CAST(round("start" * 1000) AS BIGINT) AS a, CAST(round("end" * 1000) AS BIGINT) AS b
    FROM segments
    WHERE isfinite("start") AND isfinite("end")
      AND "start" BETWEEN -2147483648 AND 2147483647 AND "end" BETWEEN -2147483648 AND 2147483647
),
usable AS (SELECT DISTINCT * FROM spoken WHERE b > a),
points AS (SELECT uniqueid, a AS t FROM usable UNION SELECT uniqueid, b FROM usable),
spans AS (
    SELECT uniqueid, t, lead(t) OVER (PARTITION BY uniqueid ORDER BY t) AS next_t FROM points
),
who AS (
    SELECT s.uniqueid, s.t, s.next_t - s.t AS ms,
           coalesce(bool_or(u.speaker IN ('A', '1')), false) AS agent,
           coalesce(bool_or(u.speaker IN ('B', '2')), false) AS customer,
           count(u.uniqueid) > 0 AS someone
    FROM spans s LEFT JOIN usable u ON u.uniqueid = s.uniqueid AND u.a <= s.t AND u.b >= s.next_t
    WHERE s.next_t IS NOT NULL
    GROUP BY ALL
)
SELECT uniqueid,
       CAST(coalesce(sum(ms) FILTER (agent), 0) AS BIGINT) AS agent_ms,
       CAST(coalesce(sum(ms) FILTER (customer), 0) AS BIGINT) AS customer_ms,
       CAST(coalesce(sum(ms) FILTER (agent AND customer), 0) AS BIGINT) AS both_ms,
       CAST(coalesce(sum(ms) FILTER (NOT someone), 0) AS BIGINT) AS silence_ms
FROM who GROUP BY uniqueid
