FROM tramitacao WHERE id_workflow_instancia IS NOT NULL
