FROM extract_rows UNION ALL BY NAME FROM stored_history
