SELECT posting_month, id_processo, id_workflow_instancia, principal_id FROM ({{workflow_months}})
