-- The ten calls that match each search best, ranked by BM25 over all utterances.
WITH searches(search) AS (VALUES ('não tra'), ('Ção, men gue'), ('ber lha bre xi')),
asked AS (
    SELECT DISTINCT search, unnest(regexp_extract_all(lower(search), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM searches
),
said AS (
    SELECT uniqueid, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+')) AS word
    FROM (SELECT DISTINCT * FROM segments)
),
calls AS (SELECT uniqueid, count(*) AS length FROM said GROUP BY uniqueid),
total AS (SELECT count(*) AS n_calls, avg(length) AS mean FROM calls),
counts AS (SELECT word, uniqueid, count(*) AS f FROM said GROUP BY word, uniqueid),
known AS (SELECT word, count(*) AS n FROM counts GROUP BY word),
scores AS (
    SELECT search, uniqueid,
           round(sum(ln(1 + (n_calls - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)), 6) AS score
    FROM asked JOIN counts USING (word) JOIN known USING (word) JOIN calls USING (uniqueid), total
    GROUP BY search, uniqueid
)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY score DESC, uniqueid) AS rank, uniqueid, score
FROM scores QUALIFY rank <= 10
