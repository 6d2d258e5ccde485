SELECT *, date_trunc('month', data_hora_lan)::DATE AS posting_month
FROM tramitacao WHERE data_hora_lan >= '2025-01-01' AND data_hora_lan < '2025-12-16'
