-- The accepted records with plain keys, and each one's place among the records of its key.
SELECT *, row_number() OVER (
    PARTITION BY id_tramitacao, id_workflow_instancia ORDER BY file_id DESC, record_no
) AS place
FROM (
    SELECT * REPLACE (
        regexp_replace(id_tramitacao, '\.0$', '') AS id_tramitacao,
        regexp_replace(id_workflow_instancia, '\.0$', '') AS id_workflow_instancia
    )
    FROM ({{csv_records}})
)
