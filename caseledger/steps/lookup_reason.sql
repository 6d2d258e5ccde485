SELECT posting_month, g.id_processo, g.id_workflow_instancia, justificativa
FROM ({{workflow_months}}) g LEFT JOIN ({{labelled_activities}}) ON id_tramitacao = last_reason_id
