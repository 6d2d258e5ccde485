WITH files AS ({{parsed_files}}), accepted AS (
    SELECT *, regexp_extract_all('{{history_columns}}', '\w+') AS expected
    FROM files WHERE verdict = 'ok'
)
SELECT file_id, verdict, len(records) AS n_records,
       len([1 FOR fields IN records IF len(fields) < len(names)]) AS n_short,
       [name FOR name IN expected IF NOT list_contains(names, name)] AS missing_columns,
       [name FOR name IN names IF NOT list_contains(expected, name)] AS extra_columns
FROM accepted
UNION ALL BY NAME
SELECT file_id, verdict FROM files WHERE verdict != 'ok'
