WITH months AS (
    SELECT run_id, date_trunc('month', MenorLancamentoPrincipal)::DATE AS posting_month,
           list(DISTINCT concat(id_tramitacao, '/', id_workflow_instancia)) AS pairs
    FROM extract_rows GROUP BY ALL
), compared AS (
    SELECT *, lag(pairs) OVER (PARTITION BY posting_month ORDER BY run_id) AS earlier FROM months
)
SELECT run_id, posting_month, len(pairs) AS n_keys, len(earlier) AS previous_keys,
       len(earlier) - len(list_intersect(earlier, pairs)) AS n_lost,
       (5 * n_keys < 4 * previous_keys) IS TRUE AS suspect
FROM compared
