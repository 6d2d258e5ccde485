WITH texts AS (
    SELECT line_no, COLUMNS(* EXCLUDE (line_no))::VARCHAR FROM stored_history
    UNION ALL BY NAME
    SELECT NULL AS line_no
)
SELECT column_name, count(line_no) - count(cell) AS n_null, count(DISTINCT cell) AS n_distinct,
       count(*) FILTER (cell = '') AS n_empty,
       count(*) FILTER (
           CASE WHEN regexp_matches(column_name, '(Principal|SUB|_em)$')
                THEN cell < '1900' OR contains(cell, '.')
                ELSE regexp_matches(cell, '[\x00-\x08\x0B-\x1F]') END
       ) AS n_unclean
FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
GROUP BY ALL
