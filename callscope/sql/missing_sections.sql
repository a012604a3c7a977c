-- Sections with no marker at all, for every usable reply row that does not parse.
WITH extracted AS (
    SELECT callid, requested_at, attempt, status_code, response_json,
           CASE WHEN json_valid(response_json) THEN
               CASE WHEN json_type(response_json, '$.choices[0].message.content') = 'VARCHAR'
                    THEN json_extract_string(response_json, '$.choices[0].message.content') END
           END AS content
    FROM model_replies
),
outcomes AS (
    SELECT *,
           CASE WHEN content IS NOT NULL THEN 'ok'
                WHEN response_json IS NOT NULL AND NOT json_valid(response_json) THEN 'invalid'
                WHEN status_code IS NULL OR status_code <> 200 THEN 'failed'
                ELSE 'empty' END AS outcome
    FROM extracted
),
rows_groups AS (
    SELECT callid, requested_at, attempt, content,
           COALESCE(regexp_matches(content, '(?s)1[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)2[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)3[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)4[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)5[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)6[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*)'), false) AS parsed,
           regexp_extract(content, '(?s)1[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)2[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)3[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)4[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)5[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*?)6[\t-\r\x1c-\x1f\x85\p{Z}]*[-:](.*)', ['a1', 'a2', 'a3', 'a4', 'a5', 'a6']) AS g
    FROM (SELECT * FROM outcomes WHERE outcome = 'ok')
),
rows AS (
    SELECT callid, requested_at, attempt, content, parsed,
           CASE WHEN parsed THEN regexp_replace(g.a1, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS descricao_problema,
           CASE WHEN parsed THEN regexp_replace(g.a2, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS descricao_solucao,
           CASE WHEN parsed THEN regexp_replace(g.a3, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS tipo_problema,
           CASE WHEN parsed THEN regexp_replace(g.a4, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS tempo_gasto_etapas,
           CASE WHEN parsed THEN regexp_replace(g.a5, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS sugestao_feedback,
           CASE WHEN parsed THEN regexp_replace(g.a6, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS problema_resolvido
    FROM rows_groups
)
SELECT callid, requested_at, attempt,
       concat_ws(', ',
        CASE WHEN NOT regexp_matches(content, '1[\t-\r\x1c-\x1f\x85\p{Z}]*[-:]') THEN 'Descrição do Problema' END,
        CASE WHEN NOT regexp_matches(content, '2[\t-\r\x1c-\x1f\x85\p{Z}]*[-:]') THEN 'Descrição da Solução' END,
        CASE WHEN NOT regexp_matches(content, '3[\t-\r\x1c-\x1f\x85\p{Z}]*[-:]') THEN 'Tipo de problema' END,
        CASE WHEN NOT regexp_matches(content, '4[\t-\r\x1c-\x1f\x85\p{Z}]*[-:]') THEN 'Tempo gasto em cada etapa' END,
        CASE WHEN NOT regexp_matches(content, '5[\t-\r\x1c-\x1f\x85\p{Z}]*[-:]') THEN 'Sugestão ou feedback' END,
        CASE WHEN NOT regexp_matches(content, '6[\t-\r\x1c-\x1f\x85\p{Z}]*[-:]') THEN 'Problema resolvido' END) AS missing
FROM rows
WHERE NOT parsed
