SELECT posting_month, id_processo, id_workflow_instancia, last_reason_id FROM ({{workflow_months}})
