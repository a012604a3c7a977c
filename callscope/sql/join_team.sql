-- Team name of each analyst through the team id held as text.
WITH analyst AS (
    SELECT id AS analyst_id, name AS analyst_name, team AS analyst_team,
           CAST(id AS VARCHAR) AS id_text
    FROM analysts
),
team AS (
    SELECT team AS team_name, CAST(id AS VARCHAR) AS team_text FROM teams
)
SELECT x.id, x.team, t.team_name
FROM analysts x LEFT JOIN team t ON x.team = t.team_text
