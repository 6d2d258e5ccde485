WITH kept AS (
    FROM ({{effective_history}})
    WHERE GrupoTrabalho IS NOT NULL AND MenorLancamentoPrincipal >= '1900-01-01'
), calendar AS (
    SELECT GrupoTrabalho,
           unnest(generate_series(min(posting_month), max(posting_month), INTERVAL 1 MONTH))::DATE
               AS posting_month
    FROM kept GROUP BY GrupoTrabalho
), counts AS (
    SELECT GrupoTrabalho, posting_month, count(line_no) AS n_rows
    FROM calendar LEFT JOIN kept USING (GrupoTrabalho, posting_month) GROUP BY ALL
)
SELECT *, n_rows / nullif(lag(n_rows) OVER series, 0) - 1 AS growth,
       avg(n_rows) OVER (series ROWS 2 PRECEDING) AS mean_3_months,
       (sum(n_rows) OVER series)::BIGINT AS running_total
FROM counts WINDOW series AS (PARTITION BY GrupoTrabalho ORDER BY posting_month)
