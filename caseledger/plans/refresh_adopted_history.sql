WITH adopted AS ({{adopted_rows}}), candidates AS (
    SELECT *, 1 AS run_id, 1 AS line_no FROM ({{cleaned_extract}}) UNION ALL BY NAME FROM adopted
), typed AS ({{winning_rows}})
SELECT {{history_columns}}, observacao FROM ({{history_as_text}})
