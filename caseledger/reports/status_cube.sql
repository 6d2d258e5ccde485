SELECT grouping(GrupoTrabalho) = 1 AS all_groups, grouping(posting_month) = 1 AS all_months,
       grouping(situacao) = 1 AS all_statuses, GrupoTrabalho, posting_month, situacao,
       count(*) AS n_rows, count(DISTINCT id_processo) AS n_cases,
       coalesce(sum(QtdAgendas), 0)::BIGINT AS n_subevents
FROM ({{effective_history}})
GROUP BY CUBE (GrupoTrabalho, posting_month, situacao) HAVING n_rows > 0
