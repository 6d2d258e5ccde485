-- The activities with their case's work group, and with times before 1900 as null.
SELECT t.* REPLACE (
           CASE WHEN data_hora_lan >= '1900-01-01' THEN data_hora_lan END AS data_hora_lan,
           CASE WHEN ag_data_hora >= '1900-01-01' THEN ag_data_hora END AS ag_data_hora,
           CASE WHEN cumprido_em >= '1900-01-01' THEN cumprido_em END AS cumprido_em
       ),
       grupo_trabalho
FROM tramitacao t LEFT JOIN cad_processo ON pj = id_processo
