SELECT * EXCLUDE (posting_month) FROM ({{effective_history}})
