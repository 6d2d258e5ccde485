SELECT id_tramitacao, id_workflow_instancia, file_id, record_no, situacao, texto,
       count(*) OVER same_key AS n_records, count(DISTINCT file_id) OVER same_key AS n_files
FROM ({{keyed_records}})
WINDOW same_key AS (PARTITION BY id_tramitacao, id_workflow_instancia)
QUALIFY place = 1
