SELECT posting_month, id_processo, id_workflow_instancia,
       list_min(posted) AS MenorDataLancamentoSUB, list_min(started) AS MenorContagemSUB,
       list_min(due) AS MenorFatalSUB
FROM ({{workflow_months}})
