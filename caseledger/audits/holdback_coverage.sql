WITH taken AS (
    SELECT DISTINCT change_id, id_tramitacao, date_trunc('month', data_hora_lan) AS posting_month,
           changed_at::DATE - data_hora_lan::DATE AS age
    FROM activity_changes WHERE op != 'D' AND data_hora_lan >= '1900-01-01'
)
SELECT held_days, count(change_id) AS n_late, count(DISTINCT id_tramitacao) AS n_activities,
       count(DISTINCT posting_month) AS n_months,
       count(change_id) / (SELECT nullif(count(*), 0) FROM taken) AS late_share
FROM unnest([0, 7, 15, 30, 60, 90]) choices(held_days) LEFT JOIN taken ON age > held_days
GROUP BY held_days
