SELECT posting_month, g.id_processo, g.id_workflow_instancia, id_tramitacao, id_tramitacao_situacao,
       id_pessoa_atribuida, id_pessoa_solicitante, id_pessoa_solicitada, cumprido_por
FROM ({{workflow_months}}) g LEFT JOIN tramitacao ON id_tramitacao = last_subevent_id
