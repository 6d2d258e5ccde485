GrupoTrabalho, MenorLancamentoPrincipal, FatalPrincipal, ContagemPrincipal, evento, ID,
id_workflow_instancia, id_tramitacao, id_processo, id_tramitacao_situacao, id_tramitacao_motivo,
QtdAgendas, MenorDataLancamentoSUB, MenorContagemSUB, MenorFatalSUB, MaiorDataLancamentoSUB,
MaiorContagemSUB, MaiorFatalSUB, IdPessoaAtribuida, IdPessoaSolicitante, IdPessoaSolicitada,
CumpridoPor, cumprido_em, texto, situacao, justificativa
