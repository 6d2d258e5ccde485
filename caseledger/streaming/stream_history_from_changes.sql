WITH activity_log AS ({{apply_activity_changes}}),
scoped AS (FROM ({{chosen_activities}}) WHERE data_hora_lan < '2026-02-14')
SELECT {{history_columns}} FROM ({{history_of_scoped}})
