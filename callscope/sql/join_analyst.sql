-- Analyst of each agent dial string, by text match of id to extension.
WITH analyst AS (
    SELECT id AS analyst_id, name AS analyst_name, team AS analyst_team,
           CAST(id AS VARCHAR) AS id_text
    FROM analysts
),
team AS (
    SELECT team AS team_name, CAST(id AS VARCHAR) AS team_text FROM teams
),
agents AS (SELECT DISTINCT agente FROM queue_calls)
SELECT g.agente, a.analyst_id, a.analyst_name AS name
FROM agents g LEFT JOIN analyst a ON right(g.agente, 3) = a.id_text
