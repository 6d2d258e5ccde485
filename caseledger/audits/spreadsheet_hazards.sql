WITH uncleaned AS ({{effective_history}}), cells AS (
    FROM ({{cleaned_history}})
    UNPIVOT (cell FOR column_name IN (evento, texto, situacao, justificativa))
), judged AS (
    SELECT id_tramitacao, id_workflow_instancia, column_name,
           regexp_matches(cell, '^[-=+@]') AS runs_as_formula,
           length(regexp_replace(cell, '[\x{10000}-\x{10FFFF}]', '..', 'g')) > 32767
               AS overflows_cell,
           cell IN (
               'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
               'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
           ) AS reads_as_missing
    FROM cells
)
SELECT * EXCLUDE (applies)
FROM judged UNPIVOT (applies FOR hazard IN (runs_as_formula, overflows_cell, reads_as_missing))
WHERE applies
