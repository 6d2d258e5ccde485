FROM ({{first_principal_id}}) WHERE principal_id IS NOT NULL
