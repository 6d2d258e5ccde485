WITH runs AS ({{checked_runs}}), starts AS (
    SELECT *, unnest(range(date_trunc('month', first_day), cutoff, INTERVAL 1 MONTH))::DATE
                  AS window_start
    FROM runs WHERE problem IS NULL
), windows AS (
    SELECT *, least(window_start + INTERVAL 1 MONTH, cutoff)::DATE AS window_end FROM starts
)
SELECT run_id, window_start, window_end,
       (SELECT count(*) FROM tramitacao JOIN cad_processo ON pj = id_processo
        WHERE list_contains(work_groups, grupo_trabalho)
          AND data_hora_lan >= window_start AND data_hora_lan < window_end) AS n_activities,
       problem
FROM windows
UNION ALL BY NAME
SELECT run_id, problem FROM runs WHERE problem IS NOT NULL
