SELECT id_tramitacao, ID, QtdAgendas, IdPessoaAtribuida, IdPessoaSolicitante, IdPessoaSolicitada,
       CumpridoPor, situacao
FROM ({{monthly_history}})
