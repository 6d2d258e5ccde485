SELECT h.line_no, h.id_tramitacao, h.id_workflow_instancia,
       CASE WHEN t.id_tramitacao IS NULL THEN 'deleted'
            WHEN t.id_workflow_instancia IS DISTINCT FROM h.id_workflow_instancia
                THEN 'workflow_changed'
            WHEN s.id_tramitacao IS NULL THEN 'out_of_scope'
            WHEN s.is_sub IS NOT FALSE THEN 'not_principal'
            ELSE 'not_first' END AS cause
FROM ({{covered_history}}) h
ANTI JOIN ({{monthly_history}}) m
  ON m.id_tramitacao = h.id_tramitacao
 AND m.id_workflow_instancia IS NOT DISTINCT FROM h.id_workflow_instancia
LEFT JOIN tramitacao t ON t.id_tramitacao = h.id_tramitacao
LEFT JOIN ({{settled_activities}}) s ON s.id_tramitacao = h.id_tramitacao
