-- The activities in the default scope.
WITH activity_log AS (FROM tramitacao)
FROM ({{chosen_activities}}) WHERE data_hora_lan < '2025-12-16'
