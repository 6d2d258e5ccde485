FROM tramitacao WHERE id_workflow_instancia IS NULL AND evento NOT IN ('$CT', '$EP', 'AEDP')
