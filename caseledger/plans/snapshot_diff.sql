WITH versions AS ({{snapshot_rows}}), contents AS (
    SELECT snapshot_run, age, id_tramitacao, id_workflow_instancia,
           struct_pack({{history_columns}}) AS content
    FROM versions
), pairs AS (
    SELECT 'catch_up' AS comparison,
           any_value(content) FILTER (snapshot_run IS NULL) AS earlier,
           any_value(content) FILTER (age = 0) AS later
    FROM contents GROUP BY id_tramitacao, id_workflow_instancia
    UNION ALL
    SELECT 'rollback', any_value(content) FILTER (age = 0), any_value(content) FILTER (age = 1)
    FROM contents GROUP BY id_tramitacao, id_workflow_instancia
)
SELECT comparison,
       CASE WHEN earlier IS NULL THEN 'insert' WHEN later IS NULL THEN 'delete' ELSE 'update' END
           AS change_kind,
       CASE WHEN change_kind != 'update' THEN [] ELSE list_filter(
           json_keys(to_json(later)),
           lambda name: (to_json(later) ->> name) IS DISTINCT FROM (to_json(earlier) ->> name)
       ) END AS changed_columns,
       unnest(coalesce(later, earlier))
FROM pairs
WHERE earlier IS DISTINCT FROM later AND EXISTS (FROM extract_rows)
