WITH typed AS (
    SELECT file_id, record_no, evento, texto, situacao, justificativa,
           try_cast(regexp_extract(GrupoTrabalho, '^(-?[0-9]+)(\.0)?$', 1) AS INT) AS GrupoTrabalho,
           try_cast(regexp_extract(
               COLUMNS('^(ID|id_.*|QtdAgendas|IdPessoa.*|CumpridoPor)$'), '^(-?[0-9]+)(\.0)?$', 1
           ) AS BIGINT),
           try_cast(regexp_extract(
               regexp_replace(COLUMNS('(Principal|SUB|_em)$'), '^0000', 'year zero'),
               '^\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$'
           ) AS TIMESTAMP),
           list_count([{{history_columns}}]) AS n_values
    FROM ({{csv_records}})
)
SELECT file_id, record_no, {{history_columns}}
FROM (
    SELECT *, list_count([UNPACK(COLUMNS(* EXCLUDE (file_id, record_no, n_values))::VARCHAR)])
        AS n_read
    FROM typed
)
WHERE id_tramitacao IS NOT NULL AND n_read = n_values
