WITH labelled AS ({{labelled_activities}})
SELECT posting_month, id_processo, id_workflow_instancia,
       (SELECT situacao FROM labelled WHERE id_tramitacao = principal_id) AS principal_status,
       (SELECT situacao FROM labelled WHERE id_tramitacao = last_subevent_id) AS subevent_status
FROM ({{workflow_months}})
