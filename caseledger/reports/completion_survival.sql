WITH aged AS (
    SELECT grupo_trabalho, (cumprido_em < '2026-01-15') IS TRUE AS is_done,
           greatest(if(is_done, cumprido_em::DATE, DATE '2026-01-15') - data_hora_lan::DATE, 0)::INT
               AS age_days
    FROM ({{plausible_activities}}) WHERE data_hora_lan < '2026-01-15'
), steps AS (
    SELECT grupo_trabalho, age_days,
           (SELECT count(*) FROM aged o WHERE o.age_days >= a.age_days
               AND o.grupo_trabalho IS NOT DISTINCT FROM a.grupo_trabalho) AS n_at_risk,
           count(*) AS n_done
    FROM aged a WHERE is_done GROUP BY 1, 2
)
SELECT *, product(1 - n_done / n_at_risk) OVER (PARTITION BY grupo_trabalho ORDER BY age_days)
    AS open_share
FROM steps
