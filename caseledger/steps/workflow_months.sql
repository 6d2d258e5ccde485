-- Each workflow's month in the default scope, with the ids of the activities that represent it.
SELECT period AS posting_month, id_processo, id_workflow_instancia,
       count(*) AS n_activities,
       min(id_tramitacao) FILTER (NOT is_sub) AS principal_id,
       count(*) FILTER (is_sub) AS QtdAgendas,
       max(id_tramitacao) FILTER (is_sub) AS last_subevent_id,
       max(id_tramitacao) FILTER (is_sub AND id_tramitacao_motivo IS NOT NULL) AS last_reason_id,
       list(data_hora_lan) FILTER (is_sub) AS posted,
       list(prazo_data_inicio) FILTER (is_sub) AS started,
       list(ag_data_hora) FILTER (is_sub) AS due
FROM ({{settled_activities}})
WHERE id_workflow_instancia IS NOT NULL AND evento IS NOT NULL
GROUP BY ALL
