SELECT id_tramitacao, CASE WHEN year(COLUMNS('data|_em$')) >= 1900 THEN COLUMNS('data|_em$') END
FROM tramitacao
