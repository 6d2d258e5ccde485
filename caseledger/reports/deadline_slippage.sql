SELECT GrupoTrabalho, evento, count(*) AS n_rows, count(*) FILTER (slip > 0) AS n_slipped,
       median(slip) FILTER (slip > 0) AS median_slip_days,
       (max(slip) FILTER (slip > 0))::INT AS max_slip_days
FROM (SELECT *, MaiorFatalSUB::DATE - FatalPrincipal::DATE AS slip FROM ({{effective_history}}))
WHERE FatalPrincipal >= '1900-01-01' AND MaiorFatalSUB >= '1900-01-01'
GROUP BY ALL
