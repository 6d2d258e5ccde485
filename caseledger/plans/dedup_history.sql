SELECT *, count(*) OVER same_key AS n_copies,
       date_trunc('month', MenorLancamentoPrincipal)::DATE AS posting_month
FROM stored_history
WINDOW same_key AS (PARTITION BY id_tramitacao, id_workflow_instancia)
QUALIFY line_no = min(line_no) OVER same_key
