SELECT phase, date_trunc('month', MenorLancamentoPrincipal)::DATE AS posting_month,
       count(*) AS n_rows,
       count(DISTINCT [id_tramitacao, id_workflow_instancia]) AS n_keys,
       coalesce(sum(QtdAgendas), 0)::BIGINT AS n_subevents
FROM (
    SELECT 'after_stop' AS phase, * FROM stored_history
    UNION ALL BY NAME
    SELECT 'after_restart' AS phase, * FROM ({{refresh_history}})
)
GROUP BY ALL
