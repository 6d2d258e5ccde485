WITH taken AS (FROM ({{settled_activities}}) WHERE id_workflow_instancia IS NOT NULL),
orphans AS (
    SELECT id_processo, id_workflow_instancia, period AS posting_month, count(*) AS n_subevents,
           max(id_tramitacao) AS last_subevent_id, max(data_hora_lan) AS last_posted
    FROM taken WHERE evento IS NOT NULL GROUP BY ALL HAVING bool_and(is_sub)
)
SELECT *, (
    SELECT id_tramitacao FROM taken t
    WHERE NOT is_sub AND t.id_processo = o.id_processo
      AND t.id_workflow_instancia = o.id_workflow_instancia AND period < posting_month
    ORDER BY period DESC, id_tramitacao LIMIT 1
) AS earlier_history_id
FROM orphans o
