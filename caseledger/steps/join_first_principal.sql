SELECT posting_month, g.id_processo, g.id_workflow_instancia,
       t.* EXCLUDE (id_processo, id_workflow_instancia)
FROM ({{workflow_months}}) g JOIN tramitacao t ON id_tramitacao = principal_id
