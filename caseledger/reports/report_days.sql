-- Every work group with every day of 2025.
SELECT grupo_trabalho, DATE '2025-01-01' + unnest(range(365))::INT AS report_day
FROM (SELECT DISTINCT grupo_trabalho FROM cad_processo WHERE grupo_trabalho IS NOT NULL)
