-- Per history key, the row of `candidates` with the highest run_id and then the lowest line_no.
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY id_tramitacao, id_workflow_instancia ORDER BY run_id DESC NULLS LAST, line_no
) = 1
