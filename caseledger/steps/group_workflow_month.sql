SELECT posting_month, id_processo, id_workflow_instancia, n_activities FROM ({{workflow_months}})
