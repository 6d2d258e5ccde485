SELECT id_tramitacao, strftime(COLUMNS('data|_em$'), '%Y-%m-%d %H:%M:%S') FROM tramitacao
