WITH counts AS (
    SELECT grupo_trabalho, data_hora_lan::DATE AS posting_day, count(*) AS n
    FROM ({{plausible_activities}}) GROUP BY ALL
), weeks AS (
    SELECT *, report_day - 7 * weeks_back AS posting_day
    FROM (SELECT *, unnest(range(9))::INT AS weeks_back FROM ({{report_days}}))
)
SELECT grupo_trabalho, report_day, max(coalesce(n, 0)) FILTER (weeks_back = 0) AS n_posted,
       median(coalesce(n, 0)) FILTER (weeks_back > 0) AS usual,
       n_posted >= 10 AND n_posted > 3 * usual AS is_spike
FROM weeks LEFT JOIN counts USING (grupo_trabalho, posting_day)
GROUP BY 1, 2
