-- The history after each run, and before the first. The newest snapshot has the `age` 0.
WITH snapshots AS (
    SELECT snapshot_run, row_number() OVER (ORDER BY snapshot_run DESC NULLS LAST) - 1 AS age
    FROM (SELECT run_id AS snapshot_run FROM extract_rows UNION SELECT NULL)
)
SELECT snapshot_run, age, {{history_columns}}
FROM snapshots
JOIN (FROM extract_rows UNION ALL BY NAME FROM stored_history)
    ON run_id IS NULL OR run_id <= snapshot_run
QUALIFY row_number() OVER (
    PARTITION BY age, id_tramitacao, id_workflow_instancia ORDER BY run_id DESC NULLS LAST, line_no
) = 1
