FROM ({{monthly_history}}) WHERE id_workflow_instancia IS NOT NULL
