-- The analysts dimension after two loads: each analyst once.
SELECT DISTINCT id, name, team, extension FROM analysts
