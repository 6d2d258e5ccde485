SELECT GrupoTrabalho, posting_month,
       (row_number() OVER (stratum ORDER BY count(*) DESC, justificativa))::INT AS reason_rank,
       justificativa, count(*) AS n_rows, count(*) / sum(count(*)) OVER stratum AS reason_share
FROM ({{effective_history}})
WHERE justificativa != ''
GROUP BY GrupoTrabalho, posting_month, justificativa
WINDOW stratum AS (PARTITION BY GrupoTrabalho, posting_month)
QUALIFY reason_rank <= 3
