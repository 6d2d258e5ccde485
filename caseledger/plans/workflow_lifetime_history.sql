WITH scoped AS (
    SELECT * REPLACE (0 AS period) FROM ({{settled_activities}})
    WHERE id_workflow_instancia IS NOT NULL
), months AS (
    SELECT id_processo, id_workflow_instancia,
           count(DISTINCT date_trunc('month', data_hora_lan)) AS n_months
    FROM scoped WHERE evento IS NOT NULL GROUP BY ALL
)
SELECT {{history_columns}}, n_principals, n_months
FROM ({{history_of_scoped}}) JOIN months USING (id_processo, id_workflow_instancia)
