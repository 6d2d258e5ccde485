SELECT GrupoTrabalho, posting_month, IdPessoaAtribuida, count(*) AS n_rows,
       coalesce(sum(QtdAgendas), 0)::BIGINT AS n_subevents,
       count(*) FILTER (CumpridoPor = IdPessoaAtribuida) AS n_done_by_self,
       count(*) / sum(count(*)) OVER stratum AS load_share,
       (rank() OVER (stratum ORDER BY count(*) DESC))::INT AS load_rank
FROM ({{effective_history}})
WHERE IdPessoaAtribuida IS NOT NULL
GROUP BY 1, 2, 3
WINDOW stratum AS (PARTITION BY GrupoTrabalho, posting_month)
