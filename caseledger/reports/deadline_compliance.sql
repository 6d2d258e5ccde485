WITH judged AS (
    SELECT *, CASE WHEN (FatalPrincipal >= '1900-01-01') IS NOT TRUE THEN 'no_deadline'
                   WHEN (cumprido_em >= '1900-01-01') IS NOT TRUE THEN 'open'
                   WHEN cumprido_em <= FatalPrincipal THEN 'on_time' ELSE 'late' END AS state
    FROM ({{effective_history}})
)
SELECT GrupoTrabalho, posting_month, count(*) AS n_rows,
       count(*) FILTER (state = 'no_deadline') AS n_no_deadline,
       count(*) FILTER (state = 'open') AS n_open,
       count(*) FILTER (state = 'on_time') AS n_on_time,
       count(*) FILTER (state = 'late') AS n_late,
       n_on_time / nullif(n_on_time + n_late, 0) AS on_time_rate
FROM judged GROUP BY 1, 2
