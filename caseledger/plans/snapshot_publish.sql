WITH candidates AS (
    FROM extract_rows WHERE run_id < (SELECT max(run_id) FROM extract_rows)
    UNION ALL BY NAME
    FROM stored_history
)
SELECT {{history_columns}}, run_id AS source_run FROM ({{winning_rows}})
