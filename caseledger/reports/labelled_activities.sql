SELECT t.*, grupo_trabalho,
       CASE WHEN evento IN ('$CT', '$EP', 'AEDP') THEN 'sub'
            WHEN evento IS NOT NULL THEN 'principal' END AS event_kind,
       statuses.descricao AS situacao, reasons.descricao AS justificativa
FROM tramitacao t
LEFT JOIN cad_processo ON pj = id_processo
LEFT JOIN tramitacao_situacao statuses USING (id_tramitacao_situacao)
LEFT JOIN tramitacao_motivo reasons USING (id_tramitacao_motivo)
