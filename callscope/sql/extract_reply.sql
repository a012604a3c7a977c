-- Reply text of every model response row, or why there is none.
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
)
SELECT callid, requested_at, attempt, content, outcome FROM outcomes
