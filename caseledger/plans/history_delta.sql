WITH earlier AS ({{monthly_history}}),
activity_log AS ({{apply_activity_changes}}),
scoped AS (FROM ({{chosen_activities}}) WHERE data_hora_lan < '2025-12-16'),
later AS (SELECT {{history_columns}} FROM ({{history_of_scoped}}))
SELECT CASE WHEN EXISTS (
           FROM earlier e
           WHERE e.id_tramitacao = l.id_tramitacao
             AND e.id_workflow_instancia IS NOT DISTINCT FROM l.id_workflow_instancia
       ) THEN 'update' ELSE 'insert' END AS change_kind, *
FROM (FROM later EXCEPT FROM earlier) l
UNION ALL
SELECT 'delete', *
FROM earlier e ANTI JOIN later l
  ON e.id_tramitacao = l.id_tramitacao
 AND e.id_workflow_instancia IS NOT DISTINCT FROM l.id_workflow_instancia
