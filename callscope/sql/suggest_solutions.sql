-- Every open call against every solved one, by the share of words in common.
WITH first_rows AS (
    SELECT * FROM call_analyses QUALIFY row_number() OVER (PARTITION BY callid ORDER BY id) = 1
),
counted AS (
    SELECT callid, descricao_solucao AS solution,
           list_distinct(regexp_extract_all(lower(descricao_problema), '[\p{L}\p{M}\p{Nd}]+')) AS words,
           coalesce(regexp_replace(lower(problema_resolvido), '^\s+|\s+$', '', 'g') = 'sim', false) AS ok
    FROM first_rows
),
common AS (
    SELECT coalesce(list(word), []) AS ignored FROM (
        SELECT word FROM (SELECT unnest(words) AS word FROM counted)
        GROUP BY word HAVING count(*) * 10 > (SELECT count(*) FROM counted))
),
calls AS (
    SELECT callid, solution, ok,
           list_filter(words, lambda w: NOT list_contains(ignored, w)) AS words
    FROM counted, common
),
pairs AS (
    SELECT o.callid, s.callid AS solved_callid, s.solution, len(list_intersect(o.words, s.words)) AS shared,
           len(o.words) + len(s.words) AS both_sizes
    FROM calls o JOIN calls s ON NOT o.ok AND s.ok AND trim(s.solution) <> ''
),
ranked AS (
    SELECT *, shared / (both_sizes - shared) AS likeness,
           row_number() OVER (PARTITION BY callid ORDER BY shared / (both_sizes - shared) DESC, solved_callid) AS rank
    FROM pairs WHERE shared > 0
)
SELECT callid, CAST(rank AS INTEGER) AS rank, solved_callid, likeness, solution FROM ranked WHERE rank <= 3
