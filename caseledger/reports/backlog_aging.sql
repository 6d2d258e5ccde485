SELECT grupo_trabalho,
       CASE WHEN ag_data_hora IS NULL THEN 'no_deadline'
            WHEN overdue > 90 THEN 'over_90' WHEN overdue > 30 THEN '31_90'
            WHEN overdue > 7 THEN '8_30' WHEN overdue > 0 THEN '1_7' ELSE 'not_due' END AS bucket,
       count(*) AS n_open, count(*) - count(id_pessoa_atribuida) AS n_unassigned,
       min(data_hora_lan) AS oldest_posted
FROM (SELECT *, DATE '2026-01-15' - ag_data_hora::DATE AS overdue FROM ({{plausible_activities}}))
WHERE data_hora_lan < '2026-01-15' AND (cumprido_em IS NULL OR cumprido_em >= '2026-01-15')
GROUP BY ALL
