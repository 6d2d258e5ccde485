-- Per key, the first readable record of the newest file, with its remarks.
WITH candidates AS (
    SELECT *, file_id AS run_id, record_no AS line_no
    FROM ({{import_legacy_history}})
    JOIN (SELECT file_id, record_no, observacao FROM ({{csv_records}})) USING (file_id, record_no)
)
SELECT {{history_columns}}, observacao FROM ({{winning_rows}})
