-- Each CSV download with its lines of fields, its header and its verdict.
WITH texts AS (
    SELECT file_id, regexp_replace(coalesce(content, ''), '^\x{FEFF}', '') AS body FROM csv_files
), parsed AS (
    SELECT *, [
        [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,"]*),', 1)
        ]
        FOR line IN regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+')
    ] AS lines
    FROM texts
)
SELECT file_id, lines[1] AS names, lines[2:] AS records,
       CASE WHEN regexp_full_match(body, '(\r?\n)*') THEN 'empty'
            WHEN NOT regexp_full_match(
                body, '((("[^"]*")+|[^",\r\n]*)(,|\r?\n))*(("[^"]*")+|[^",\r\n]*)'
            ) THEN 'bad_syntax'
            WHEN NOT list_has_all(names, ['id_tramitacao', 'id_workflow_instancia'])
                THEN 'missing_key'
            WHEN list_max([len(line) FOR line IN lines]) > len(names) THEN 'long_record'
            ELSE 'ok' END AS verdict
FROM parsed
