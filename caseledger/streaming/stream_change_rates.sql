WITH windowed AS (
    SELECT DISTINCT *,
           time_bucket(INTERVAL 15 MINUTES, changed_at) - unnest(range(4)) * INTERVAL 15 MINUTES
               AS window_start
    FROM activity_changes
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, op, count(*) AS n_changes,
       count(*) FILTER (
           data_hora_lan >= '1900-01-01' AND changed_at::DATE - data_hora_lan::DATE > 30
       ) AS n_settled
FROM windowed GROUP BY window_start, op
