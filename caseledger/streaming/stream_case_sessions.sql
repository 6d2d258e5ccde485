WITH gaps AS (
    SELECT *, epoch_us(data_hora_lan) - lag(epoch_us(data_hora_lan))
        OVER (PARTITION BY id_processo ORDER BY data_hora_lan) AS gap
    FROM tramitacao WHERE id_processo IS NOT NULL AND data_hora_lan >= '1900-01-01'
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000)
        OVER (PARTITION BY id_processo ORDER BY data_hora_lan) AS session
    FROM gaps
)
SELECT id_processo, min(data_hora_lan) AS first_posted, max(data_hora_lan) AS last_posted,
       count(*) AS n_activities, count(*) FILTER (evento IN ('$CT', '$EP', 'AEDP')) AS n_subevents
FROM numbered GROUP BY id_processo, session
