SELECT line_no, GrupoTrabalho, posting_month, id_tramitacao, id_workflow_instancia,
       (row_number() OVER (stratum ORDER BY sha256('audit:' || id_tramitacao), line_no))::INT
           AS draw_no,
       count(*) OVER stratum / least(count(*) OVER stratum, 10) AS weight
FROM ({{effective_history}})
WHERE id_tramitacao IS NOT NULL
WINDOW stratum AS (PARTITION BY GrupoTrabalho, posting_month)
QUALIFY draw_no <= 10
