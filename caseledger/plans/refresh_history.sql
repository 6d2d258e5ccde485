WITH candidates AS (
    SELECT *, 1 AS run_id FROM ({{cleaned_extract}}) UNION ALL BY NAME FROM stored_history
)
SELECT {{history_columns}} FROM ({{winning_rows}})
