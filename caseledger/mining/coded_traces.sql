-- The rows of all traces, each with the code and time of the row that follows it.
SELECT *, lead(evento) OVER trace AS next_evento, lead(data_hora_lan) OVER trace AS next_time
FROM ({{plausible_activities}})
WHERE id_processo IS NOT NULL AND id_workflow_instancia IS NOT NULL AND evento IS NOT NULL
WINDOW trace AS (PARTITION BY id_processo, id_workflow_instancia ORDER BY id_tramitacao)
