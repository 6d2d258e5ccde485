id_tramitacao, id_processo, id_workflow_instancia, evento, data_hora_lan, ag_data_hora,
prazo_data_inicio, id_tramitacao_situacao, id_tramitacao_motivo, id_pessoa_atribuida,
id_pessoa_solicitante, id_pessoa_solicitada, cumprido_por, cumprido_em, texto
