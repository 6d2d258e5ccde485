WITH states AS (
    SELECT *, struct_pack({{history_columns}}) AS content FROM extract_rows
    QUALIFY line_no = min(line_no) OVER (PARTITION BY run_id, id_tramitacao, id_workflow_instancia)
), versions AS (
    FROM states
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY id_tramitacao, id_workflow_instancia ORDER BY run_id)
)
SELECT {{history_columns}}, (row_number() OVER by_run)::INT AS version_no,
       run_id AS from_run, lead(run_id) OVER by_run AS to_run
FROM versions
WINDOW by_run AS (PARTITION BY id_tramitacao, id_workflow_instancia ORDER BY run_id)
