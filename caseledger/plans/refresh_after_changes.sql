WITH activity_log AS ({{apply_activity_changes}}),
scoped AS (FROM ({{chosen_activities}}) WHERE data_hora_lan < '2026-01-15'),
uncleaned AS ({{history_of_scoped}}),
candidates AS (
    SELECT *, 2 AS run_id FROM ({{cleaned_history}})
    UNION ALL BY NAME
    SELECT *, 1 AS run_id FROM ({{cleaned_extract}})
    UNION ALL BY NAME
    SELECT *, 0 AS run_id FROM stored_history
)
SELECT {{history_columns}}, run_id AS written_by FROM ({{winning_rows}})
