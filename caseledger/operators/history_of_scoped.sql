-- History rows from `scoped`: activities with their grupo_trabalho, a flag is_sub and the `period`
-- that bounds a workflow's group. Rows are found by id and fetched again, one role at a time.
WITH members AS (
    SELECT *, CASE WHEN id_workflow_instancia IS NULL THEN id_tramitacao END AS lone_id FROM scoped
), principals AS (
    SELECT period, id_processo, id_workflow_instancia, lone_id,
           min(id_tramitacao) AS first_id, count(*) AS n_principals
    FROM members WHERE NOT is_sub GROUP BY ALL
), subevents AS (
    SELECT period, id_processo, id_workflow_instancia, count(*) AS n,
           min(data_hora_lan) AS first_posted, max(data_hora_lan) AS last_posted,
           min(prazo_data_inicio) AS first_start, max(prazo_data_inicio) AS last_start,
           min(ag_data_hora) AS first_due, max(ag_data_hora) AS last_due,
           max(id_tramitacao) AS last_id,
           arg_max(id_tramitacao_motivo, id_tramitacao)
               FILTER (id_tramitacao_motivo IS NOT NULL) AS reason_id
    FROM members WHERE is_sub GROUP BY ALL
), described AS (
    SELECT * FROM scoped LEFT JOIN tramitacao_situacao USING (id_tramitacao_situacao)
)
SELECT opening.grupo_trabalho AS GrupoTrabalho,
       opening.data_hora_lan AS MenorLancamentoPrincipal,
       opening.ag_data_hora AS FatalPrincipal,
       opening.prazo_data_inicio AS ContagemPrincipal,
       opening.evento,
       coalesce(p.lone_id, p.id_workflow_instancia) AS ID,
       p.id_workflow_instancia, p.first_id AS id_tramitacao, p.id_processo,
       opening.id_tramitacao_situacao, opening.id_tramitacao_motivo,
       coalesce(s.n, 0) AS QtdAgendas,
       s.first_posted AS MenorDataLancamentoSUB, s.first_start AS MenorContagemSUB,
       s.first_due AS MenorFatalSUB,
       s.last_posted AS MaiorDataLancamentoSUB, s.last_start AS MaiorContagemSUB,
       s.last_due AS MaiorFatalSUB,
       coalesce(closing.id_pessoa_atribuida, opening.id_pessoa_atribuida) AS IdPessoaAtribuida,
       coalesce(closing.id_pessoa_solicitante, opening.id_pessoa_solicitante)
           AS IdPessoaSolicitante,
       coalesce(closing.id_pessoa_solicitada, opening.id_pessoa_solicitada) AS IdPessoaSolicitada,
       coalesce(closing.cumprido_por, opening.cumprido_por) AS CumpridoPor,
       opening.cumprido_em, opening.texto,
       coalesce(closing.descricao, opening.descricao) AS situacao,
       (SELECT descricao FROM tramitacao_motivo r WHERE r.id_tramitacao_motivo = s.reason_id)
           AS justificativa,
       p.period, p.n_principals
FROM principals p
LEFT JOIN subevents s USING (period, id_processo, id_workflow_instancia)
JOIN described opening ON opening.id_tramitacao = p.first_id AND opening.period = p.period
LEFT JOIN described closing ON closing.id_tramitacao = s.last_id AND closing.period = p.period
