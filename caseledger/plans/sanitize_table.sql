SELECT {{activity_columns}} FROM (
    SELECT COLUMNS('^(id_.*|cumprido_por)$'),
           CASE WHEN COLUMNS('data|_em$') >= '1900-01-01'
                THEN strftime(COLUMNS('data|_em$'), '%Y-%m-%d %H:%M:%S') END,
           regexp_replace(
               regexp_replace(COLUMNS('^(evento|texto)$'), '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g'),
               '\r\n|\r', chr(10), 'g')
    FROM tramitacao
)
