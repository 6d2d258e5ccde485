WITH blanked AS (
    SELECT line_no,
           CASE WHEN COLUMNS('^(evento|texto|situacao|justificativa)$') NOT IN (
               '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
               'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
           ) THEN COLUMNS('^(evento|texto|situacao|justificativa)$') END,
           list_count([evento, texto, situacao, justificativa]) AS n_before
    FROM stored_history
)
SELECT * EXCLUDE (n_before),
       (n_before - list_count([evento, texto, situacao, justificativa]))::INT AS n_blanked
FROM blanked
