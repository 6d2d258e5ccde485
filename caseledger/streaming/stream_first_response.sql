WITH events AS (
    SELECT *, evento IN ('$CT', '$EP', 'AEDP') AS is_sub FROM tramitacao
    WHERE id_processo IS NOT NULL AND id_workflow_instancia IS NOT NULL
      AND data_hora_lan >= '1900-01-01'
)
SELECT p.id_tramitacao,
       first(s.id_tramitacao ORDER BY s.data_hora_lan, s.id_tramitacao) AS response_id,
       min(s.data_hora_lan) AS response_at
FROM events p LEFT JOIN events s
  ON s.is_sub AND s.id_processo = p.id_processo
 AND s.id_workflow_instancia = p.id_workflow_instancia
 AND s.data_hora_lan BETWEEN p.data_hora_lan AND p.data_hora_lan + INTERVAL 48 HOURS
WHERE NOT p.is_sub
GROUP BY ALL
