SELECT posting_month, id_processo, id_workflow_instancia,
       list_max(posted) AS MaiorDataLancamentoSUB, list_max(started) AS MaiorContagemSUB,
       list_max(due) AS MaiorFatalSUB
FROM ({{workflow_months}})
