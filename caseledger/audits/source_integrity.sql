WITH verdicts AS (
    SELECT id_tramitacao,
           data_hora_lan IS NULL AS no_posting_time,
           coalesce(evento, '') = '' AS no_event,
           (id_processo IN (SELECT pj FROM cad_processo)) IS NOT TRUE AS unknown_case,
           id_tramitacao_situacao IS NOT NULL AND id_tramitacao_situacao NOT IN
               (SELECT id_tramitacao_situacao FROM tramitacao_situacao) AS unknown_status,
           id_tramitacao_motivo IS NOT NULL AND id_tramitacao_motivo NOT IN
               (SELECT id_tramitacao_motivo FROM tramitacao_motivo) AS unknown_reason,
           year(data_hora_lan) < 1900 OR year(ag_data_hora) < 1900
               OR year(prazo_data_inicio) < 1900 OR year(cumprido_em) < 1900 AS time_before_1900,
           cumprido_em < data_hora_lan AND year(cumprido_em) >= 1900 AS done_before_posted,
           ag_data_hora < prazo_data_inicio AND year(ag_data_hora) >= 1900 AS due_before_start,
           evento NOT IN ('$CT', '$EP', 'AEDP')
               AND translate(trim(evento, ' '), 'acdept', 'ACDEPT') IN ('$CT', '$EP', 'AEDP')
               AS near_sub_code
    FROM tramitacao
    UNION ALL BY NAME
    SELECT NULL AS id_tramitacao
)
SELECT rule_name, count(*) FILTER (failed) AS n_failed,
       min(id_tramitacao) FILTER (failed) AS first_id
FROM verdicts UNPIVOT INCLUDE NULLS (failed FOR rule_name IN (COLUMNS(* EXCLUDE (id_tramitacao))))
GROUP BY ALL
