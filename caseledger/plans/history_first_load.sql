WITH candidates AS (FROM extract_rows WHERE run_id = (SELECT min(run_id) FROM extract_rows)),
uncleaned AS ({{winning_rows}})
{{cleaned_history}}
