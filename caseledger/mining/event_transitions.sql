SELECT evento AS from_evento, next_evento AS to_evento, count(*) AS n_steps,
       count(*) / sum(count(*)) OVER (PARTITION BY evento) AS step_share,
       median((epoch_us(next_time) - epoch_us(data_hora_lan)) / 3.6e9) AS median_hours
FROM ({{coded_traces}}) WHERE next_evento IS NOT NULL GROUP BY 1, 2
