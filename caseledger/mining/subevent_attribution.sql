WITH traces AS (SELECT *, evento IN ('$CT', '$EP', 'AEDP') AS is_sub FROM ({{coded_traces}}))
SELECT s.id_tramitacao, p.id_tramitacao AS principal_id,
       row_number() OVER (
           PARTITION BY s.id_processo, s.id_workflow_instancia, p.id_tramitacao
           ORDER BY s.id_tramitacao
       ) AS subevent_no,
       (epoch_us(s.data_hora_lan) - epoch_us(p.data_hora_lan)) / 3.6e9 AS hours_after
FROM (FROM traces WHERE is_sub) s
ASOF LEFT JOIN (FROM traces WHERE NOT is_sub) p
  ON s.id_processo = p.id_processo AND s.id_workflow_instancia = p.id_workflow_instancia
 AND s.id_tramitacao > p.id_tramitacao
