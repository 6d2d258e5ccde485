-- Each key's first stored line, with its posting month.
SELECT *, date_trunc('month', MenorLancamentoPrincipal)::DATE AS posting_month
FROM stored_history
QUALIFY line_no = min(line_no) OVER (PARTITION BY id_tramitacao, id_workflow_instancia)
