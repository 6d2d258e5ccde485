SELECT {{activity_columns}}
FROM (FROM tramitacao UNION ALL BY NAME FROM activity_changes)
QUALIFY row_number() OVER (PARTITION BY id_tramitacao ORDER BY change_id DESC NULLS LAST) = 1
    AND op IS DISTINCT FROM 'D'
