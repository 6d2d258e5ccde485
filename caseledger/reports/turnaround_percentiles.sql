SELECT grupo_trabalho, evento, count(*) AS n_done, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.9) AS p90_hours,
       quantile_cont(hours, 0.99) AS p99_hours
FROM ({{turnarounds}}) GROUP BY ALL
