SELECT *, (epoch_us(cumprido_em) - epoch_us(data_hora_lan)) / 3.6e9 AS hours
FROM ({{plausible_activities}})
WHERE cumprido_em >= data_hora_lan AND cumprido_em < '2026-01-15'
