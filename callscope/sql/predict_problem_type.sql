-- The problem type that each call's description suggests, by counts over all other calls.
WITH types(name) AS (VALUES ('Cadastro'), ('Configuração'), ('Processo'), ('Erro de Sistema')),
firsts AS (
    SELECT callid, tipo_problema AS stored,
           list_distinct(regexp_extract_all(lower(coalesce(descricao_problema, '')), '[\p{L}\p{M}\p{Nd}]+')) AS words
    FROM call_analyses QUALIFY row_number() OVER (PARTITION BY callid ORDER BY id) = 1
),
calls AS (
    SELECT firsts.*, name AS type
    FROM firsts LEFT JOIN types
      ON lower(regexp_replace(stored, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) = lower(name)
),
typed AS (SELECT * FROM calls WHERE type IS NOT NULL),
of_type AS (SELECT name, count(callid) AS r, coalesce(sum(len(words)), 0) AS c
            FROM types LEFT JOIN typed ON type = name GROUP BY name),
used AS (SELECT type, unnest(words) AS word FROM typed),
vocabulary AS (SELECT DISTINCT word FROM used),
of_word AS (SELECT word, name, count(type) AS c
            FROM vocabulary CROSS JOIN types LEFT JOIN used USING (word) WHERE type = name OR type IS NULL GROUP BY word, name),
said AS (SELECT callid, unnest(words) AS word FROM calls),
parts AS (
    SELECT calls.callid, name,
           ln((coalesce(of_word.c, 0) - own + 1) / (of_type.c - own * len(words) + (SELECT count(*) FROM vocabulary))) AS part
    FROM calls JOIN said USING (callid) JOIN vocabulary USING (word) CROSS JOIN types
    JOIN of_type USING (name) LEFT JOIN of_word USING (word, name),
         LATERAL (SELECT CASE WHEN type = name THEN 1 ELSE 0 END AS own)
),
scores AS (
    SELECT callid, stored, name,
           ln((r - CASE WHEN type = name THEN 1 ELSE 0 END + 1)
              / ((SELECT count(*) FROM typed) - CASE WHEN type IS NULL THEN 0 ELSE 1 END + 4))
           + coalesce((SELECT sum(part) FROM parts WHERE parts.callid = calls.callid AND parts.name = of_type.name), 0) AS score
    FROM calls CROSS JOIN of_type
),
best AS (SELECT *, max(score) OVER (PARTITION BY callid) AS top FROM scores)
SELECT callid, any_value(stored) AS stored, min(name) AS suggested FROM best WHERE score >= top - 1e-9 GROUP BY callid
