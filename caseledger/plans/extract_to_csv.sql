SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM ({{cleaned_extract}})
