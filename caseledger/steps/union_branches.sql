SELECT if(id_workflow_instancia IS NULL, 'standalone', 'workflow') AS row_kind, *
FROM ({{monthly_history}})
