WITH candidates AS ({{newest_extract}}), sides AS (
    SELECT true AS is_fresh, {{history_columns}} FROM ({{winning_rows}})
    UNION ALL
    SELECT false, {{history_columns}} FROM ({{effective_history}})
), pairs AS (
    SELECT id_tramitacao, id_workflow_instancia,
           any_value(to_json(sides)) FILTER (is_fresh) AS fresh,
           any_value(to_json(sides)) FILTER (NOT is_fresh) AS kept
    FROM sides GROUP BY 1, 2
), compared AS (
    SELECT *, CASE WHEN fresh IS NULL OR kept IS NULL THEN [] ELSE list_filter(
        json_keys(fresh)[2:],
        lambda name:
            json_extract_string(fresh, name) IS DISTINCT FROM json_extract_string(kept, name)
    ) END AS changed_columns
    FROM pairs
)
SELECT id_tramitacao, id_workflow_instancia,
       CASE WHEN kept IS NULL THEN 'insert' WHEN fresh IS NULL THEN 'kept'
            WHEN changed_columns = [] THEN 'unchanged' ELSE 'update' END AS change_kind,
       changed_columns
FROM compared
