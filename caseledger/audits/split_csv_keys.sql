SELECT k.id_tramitacao, k.id_workflow_instancia,
       count(DISTINCT [r.id_tramitacao, r.id_workflow_instancia]) AS n_spellings,
       count(*) AS n_records, max(file_id) AS newest_file_id
FROM ({{keyed_records}}) k JOIN ({{csv_records}}) r USING (file_id, record_no)
GROUP BY 1, 2 HAVING n_spellings > 1
