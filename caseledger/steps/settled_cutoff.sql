FROM tramitacao WHERE data_hora_lan < DATE '2026-01-15' - 30
