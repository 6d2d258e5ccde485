WITH candidates AS ({{newest_extract}} UNION ALL BY NAME FROM stored_history)
SELECT {{history_columns}} FROM ({{winning_rows}})
