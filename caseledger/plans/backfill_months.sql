WITH everything AS (
    SELECT *, GrupoTrabalho IN (10, 20, 40, 70) AND MenorLancamentoPrincipal >= '2025-03-01'
              AND MenorLancamentoPrincipal < '2025-06-01' AS is_covered
    FROM (SELECT *, 1 AS run_id FROM ({{cleaned_extract}}) UNION ALL BY NAME FROM stored_history)
), candidates AS (
    FROM everything WHERE (is_covered IS TRUE) = (run_id IS NOT NULL)
)
SELECT {{history_columns}} FROM ({{winning_rows}})
