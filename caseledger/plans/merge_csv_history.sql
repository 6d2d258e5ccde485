SELECT nullif(COLUMNS(* EXCLUDE (file_id, record_no, place)), '')
FROM ({{keyed_records}}) WHERE place = 1
