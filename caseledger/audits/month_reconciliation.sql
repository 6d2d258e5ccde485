WITH source AS (
    SELECT *, date_trunc('month', MenorLancamentoPrincipal)::DATE AS posting_month
    FROM ({{monthly_history}})
)
SELECT coalesce(s.GrupoTrabalho, h.GrupoTrabalho) AS GrupoTrabalho,
       coalesce(s.posting_month, h.posting_month) AS posting_month,
       count(s.ID) AS n_source, count(h.line_no) AS n_stored,
       count(s.ID) FILTER (h.line_no IS NOT NULL) AS n_both,
       n_source - n_both AS n_missing, n_stored - n_both AS n_extra,
       sum(coalesce(s.QtdAgendas, 0) - coalesce(h.QtdAgendas, 0))::BIGINT AS subevent_gap
FROM source s FULL JOIN ({{covered_history}}) h
  ON s.GrupoTrabalho = h.GrupoTrabalho AND s.posting_month = h.posting_month
 AND s.id_tramitacao = h.id_tramitacao
 AND s.id_workflow_instancia IS NOT DISTINCT FROM h.id_workflow_instancia
GROUP BY 1, 2
