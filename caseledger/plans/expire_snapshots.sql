SELECT snapshot_run, age = 0 AS is_current, {{history_columns}}
FROM ({{snapshot_rows}}) WHERE age < 3
