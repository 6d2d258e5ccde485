WITH tasks AS (
    SELECT id_tramitacao, grupo_trabalho, coalesce(grupo_trabalho::VARCHAR, '') AS calendar,
           ag_data_hora::DATE AS deadline,
           (cumprido_em >= '1900-01-01' AND cumprido_em < '2026-01-15') IS NOT TRUE AS is_open,
           if(is_open, DATE '2026-01-15', cumprido_em::DATE) AS ended
    FROM tramitacao LEFT JOIN cad_processo ON pj = id_processo
    WHERE ag_data_hora >= '1900-01-01'
), days AS (
    SELECT calendar, grupo_trabalho, unnest(generate_series(
        DATE '1899-01-01', greatest(max(deadline), max(ended)) + 1000, INTERVAL 1 DAY
    ))::DATE AS day
    FROM tasks GROUP BY calendar, grupo_trabalho
), working_days AS (
    SELECT calendar, day, row_number() OVER (PARTITION BY calendar ORDER BY day) AS number
    FROM days
    WHERE isodow(day) <= 5 AND NOT EXISTS (
        FROM court_holidays AS closed
        WHERE holiday_date = day
          AND (closed.grupo_trabalho IS NULL OR closed.grupo_trabalho = days.grupo_trabalho)
    )
)
SELECT id_tramitacao, grupo_trabalho, due.day AS due_date, is_open,
       greatest(last.number - due.number, 0)::INT AS working_days_late
FROM tasks
ASOF JOIN working_days AS due ON tasks.calendar = due.calendar AND deadline <= due.day
ASOF JOIN working_days AS last ON tasks.calendar = last.calendar AND ended >= last.day
