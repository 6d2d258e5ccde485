WITH facts AS (
    SELECT *, evento IN ('$CT', '$EP', 'AEDP') AS is_sub,
           data_hora_lan >= '2025-01-01' AND data_hora_lan < '2025-12-16' AS in_range
    FROM tramitacao LEFT JOIN cad_processo ON pj = id_processo
), grouped AS (
    SELECT *, min(id_tramitacao) FILTER (in_range AND NOT is_sub) OVER (
        PARTITION BY date_trunc('month', data_hora_lan), id_processo, id_workflow_instancia
    ) AS first_id
    FROM facts
)
SELECT id_tramitacao,
       CASE WHEN in_range IS NOT TRUE THEN 'out_of_range'
            WHEN pj IS NULL THEN 'no_case'
            WHEN (grupo_trabalho IN (10, 20, 40, 70)) IS NOT TRUE THEN 'other_group'
            WHEN evento IS NULL THEN 'no_event'
            WHEN id_workflow_instancia IS NULL THEN if(is_sub, 'standalone_subevent', 'standalone')
            WHEN first_id IS NULL THEN 'no_principal'
            WHEN is_sub THEN 'subevent'
            WHEN first_id = id_tramitacao THEN 'first_principal'
            ELSE 'later_principal' END AS outcome,
       CASE WHEN outcome = 'standalone' THEN id_tramitacao
            WHEN outcome IN ('subevent', 'first_principal', 'later_principal') THEN first_id
       END AS history_id
FROM grouped
