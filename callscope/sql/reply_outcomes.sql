-- Per call: attempts and errors over distinct rows, final state and last status.
WITH distinct_replies AS (SELECT DISTINCT * FROM model_replies),
extracted AS (
    SELECT callid, requested_at, attempt, status_code, response_json,
           CASE WHEN json_valid(response_json) THEN
               CASE WHEN json_type(response_json, '$.choices[0].message.content') = 'VARCHAR'
                    THEN json_extract_string(response_json, '$.choices[0].message.content') END
           END AS content
    FROM distinct_replies
),
outcomes AS (
    SELECT *,
           CASE WHEN content IS NOT NULL THEN 'ok'
                WHEN response_json IS NOT NULL AND NOT json_valid(response_json) THEN 'invalid'
                WHEN status_code IS NULL OR status_code <> 200 THEN 'failed'
                ELSE 'empty' END AS outcome
    FROM extracted
),
latest AS (
    SELECT callid, content
    FROM (SELECT callid, content,
                 row_number() OVER (PARTITION BY callid
                                    ORDER BY requested_at DESC, attempt DESC) AS rn
          FROM outcomes WHERE outcome = 'ok')
    WHERE rn = 1
),
chosen_groups AS (
    SELECT callid, content,
           COALESCE(regexp_matches(content, '(?s)1[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)2[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)3[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)4[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)5[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)6[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*)'), false) AS parsed,
           regexp_extract(content, '(?s)1[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)2[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)3[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)4[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)5[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)6[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*)', ['a1', 'a2', 'a3', 'a4', 'a5', 'a6']) AS g
    FROM latest
),
chosen AS (
    SELECT callid, content, parsed,
           CASE WHEN parsed THEN regexp_replace(g.a1, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS descricao_problema,
           CASE WHEN parsed THEN regexp_replace(g.a2, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS descricao_solucao,
           CASE WHEN parsed THEN regexp_replace(g.a3, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS tipo_problema,
           CASE WHEN parsed THEN regexp_replace(g.a4, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS tempo_gasto_etapas,
           CASE WHEN parsed THEN regexp_replace(g.a5, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS sugestao_feedback,
           CASE WHEN parsed THEN regexp_replace(g.a6, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS problema_resolvido
    FROM chosen_groups
),
per_call AS (
    SELECT callid, count(*) AS attempts,
           count(*) FILTER (WHERE outcome = 'failed') AS errors,
           count(*) FILTER (WHERE outcome IN ('empty', 'invalid')) AS n_empty,
           max(requested_at) AS last_at
    FROM outcomes GROUP BY callid
),
last_row AS (
    SELECT callid, status_code AS last_status
    FROM (SELECT callid, status_code,
                 row_number() OVER (PARTITION BY callid
                                    ORDER BY requested_at DESC, attempt DESC,
                                             status_code DESC NULLS LAST) AS rn
          FROM outcomes)
    WHERE rn = 1
)
SELECT p.callid, p.attempts, p.errors,
       CASE WHEN c.parsed THEN 'parsed'
            WHEN c.callid IS NOT NULL THEN 'unparsed'
            WHEN p.n_empty > 0 THEN 'empty'
            ELSE 'failed' END AS state,
       l.last_status
FROM per_call p
JOIN last_row l ON p.callid = l.callid
LEFT JOIN chosen c ON p.callid = c.callid
