SELECT pj, c.grupo_trabalho, count(id_tramitacao) AS n_activities,
       count(DISTINCT id_workflow_instancia) AS n_workflows,
       count(id_tramitacao) - count(cumprido_em) AS n_open, max(data_hora_lan) AS last_posted,
       last(evento ORDER BY id_tramitacao) AS last_evento,
       last(descricao ORDER BY id_tramitacao) AS last_situacao,
       (last_posted >= '2025-10-17') IS NOT TRUE AS dormant
FROM cad_processo c
LEFT JOIN ({{plausible_activities}}) ON id_processo = pj
LEFT JOIN tramitacao_situacao USING (id_tramitacao_situacao)
GROUP BY 1, 2
