WITH postings AS (
    SELECT id_tramitacao, data_hora_lan,
           (id_processo, id_workflow_instancia, evento, id_pessoa_atribuida, texto) AS likeness
    FROM tramitacao WHERE id_processo IS NOT NULL AND data_hora_lan >= '1900-01-01'
), gaps AS (
    SELECT *, epoch_us(data_hora_lan) - lag(epoch_us(data_hora_lan))
        OVER (PARTITION BY likeness ORDER BY data_hora_lan, id_tramitacao) AS gap
    FROM postings
), chains AS (
    SELECT *, count(*) FILTER (gap > 60000000)
        OVER (PARTITION BY likeness ORDER BY data_hora_lan, id_tramitacao) AS chain
    FROM gaps
)
SELECT id_tramitacao, first(id_tramitacao) OVER along AS original_id,
       (epoch_us(data_hora_lan) - first(epoch_us(data_hora_lan)) OVER along) / 1e6 AS seconds_after
FROM chains
WINDOW along AS (PARTITION BY likeness, chain ORDER BY data_hora_lan, id_tramitacao)
QUALIFY id_tramitacao != original_id
