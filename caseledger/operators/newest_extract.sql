FROM extract_rows WHERE run_id = (SELECT max(run_id) FROM extract_rows)
