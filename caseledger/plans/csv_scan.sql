SELECT * EXCLUDE (observacao) FROM ({{csv_records}})
