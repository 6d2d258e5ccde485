SELECT id_tramitacao, id_workflow_instancia, id_processo, posting_month,
       GrupoTrabalho AS filed_under, grupo_trabalho AS owned_by
FROM ({{effective_history}}) JOIN cad_processo ON pj = id_processo
WHERE GrupoTrabalho IS DISTINCT FROM grupo_trabalho
