SELECT id_tramitacao,
       regexp_replace(COLUMNS('evento|texto'), '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g')
FROM tramitacao
