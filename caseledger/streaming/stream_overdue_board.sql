SELECT id_pessoa_atribuida, count(*) AS n_open,
       count(*) FILTER (ag_data_hora >= '1900-01-01' AND ag_data_hora < '2026-02-14') AS n_overdue,
       min(ag_data_hora) FILTER (ag_data_hora >= '2026-02-14') AS next_deadline
FROM ({{apply_activity_changes}})
WHERE cumprido_em IS NULL OR cumprido_em < '1900-01-01'
GROUP BY ALL
