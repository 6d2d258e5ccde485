WITH scoped AS (
    SELECT t.*, grupo_trabalho, evento IN ('$CT', '$EP', 'AEDP') AS is_sub,
           {'run_id': run_id, 'month': date_trunc('month', data_hora_lan)} AS period
    FROM tramitacao t
    JOIN cad_processo ON pj = id_processo
    JOIN ({{checked_runs}}) ON problem IS NULL AND list_contains(work_groups, grupo_trabalho)
     AND data_hora_lan >= date_trunc('month', first_day) AND data_hora_lan < cutoff
)
SELECT period['run_id'] AS run_id, {{history_columns}} FROM ({{history_of_scoped}})
