SELECT posting_month, id_processo, id_workflow_instancia, QtdAgendas FROM ({{workflow_months}})
