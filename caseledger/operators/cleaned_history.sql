-- The history rows in `uncleaned`, cleaned.
SELECT {{history_columns}} FROM (
    SELECT COLUMNS('^(GrupoTrabalho|ID|id_.*|QtdAgendas|IdPessoa.*|CumpridoPor)$'),
           CASE WHEN COLUMNS('(Principal|SUB|_em)$') >= '1900-01-01'
                THEN substr(COLUMNS('(Principal|SUB|_em)$')::VARCHAR, 1, 19)::TIMESTAMP END,
           regexp_replace(
               regexp_replace(COLUMNS('^(evento|texto|situacao|justificativa)$'),
                              '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g'),
               '\r\n|\r', chr(10), 'g')
    FROM uncleaned
)
