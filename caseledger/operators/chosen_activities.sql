-- The rows of `activity_log` from 2025 on in the default work groups, ready to be summarized.
SELECT a.*, grupo_trabalho, evento IN ('$CT', '$EP', 'AEDP') AS is_sub,
       date_trunc('month', data_hora_lan)::DATE AS period
FROM activity_log a JOIN cad_processo ON pj = id_processo
WHERE grupo_trabalho IN (10, 20, 40, 70) AND data_hora_lan >= '2025-01-01'
