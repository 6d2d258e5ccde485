SELECT posting_month, g.id_processo, g.id_workflow_instancia, id_tramitacao, id_tramitacao_motivo
FROM ({{workflow_months}}) g LEFT JOIN tramitacao ON id_tramitacao = last_reason_id
