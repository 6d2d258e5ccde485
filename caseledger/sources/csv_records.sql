-- The accepted records with the history's columns and `observacao`, as text.
PIVOT (
    SELECT file_id, record_no, name, nullif(fields[list_position(names, name)], '') AS cell
    FROM (
        SELECT *, unnest(names) AS name
        FROM (
            SELECT file_id, names, unnest(records) AS fields,
                   generate_subscripts(records, 1) AS record_no
            FROM ({{parsed_files}}) WHERE verdict = 'ok'
        )
    )
) ON name IN ({{history_columns}}, observacao) USING any_value(cell)
