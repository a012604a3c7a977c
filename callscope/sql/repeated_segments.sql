-- Utterance ids present in several rows, with the count of distinct rows.
SELECT id, count(*) AS n_rows,
       count(DISTINCT (id, uniqueid, speaker, "start", "end", text)) AS n_distinct
FROM segments
GROUP BY id
HAVING count(*) >= 2
