WITH spans AS (
    SELECT grupo_trabalho, data_hora_lan::DATE AS posted,
           greatest(coalesce(cumprido_em, 'infinity'), data_hora_lan)::DATE AS closed
    FROM ({{plausible_activities}}) WHERE data_hora_lan IS NOT NULL
)
SELECT grupo_trabalho, report_day,
       count(*) FILTER (posted = report_day) AS n_posted,
       count(*) FILTER (closed = report_day) AS n_closed,
       count(*) FILTER (posted <= report_day AND closed > report_day) AS n_open
FROM ({{report_days}}) LEFT JOIN spans USING (grupo_trabalho)
GROUP BY ALL
