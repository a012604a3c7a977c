-- Calls stored more than once, with the count of distinct answer sets.
SELECT callid, count(*) AS n_rows,
       count(DISTINCT (descricao_problema, descricao_solucao, tipo_problema, tempo_gasto_etapas,
                       sugestao_feedback, problema_resolvido)) AS n_distinct
FROM call_analyses
GROUP BY callid
HAVING count(*) >= 2
