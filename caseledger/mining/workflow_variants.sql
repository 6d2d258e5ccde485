WITH traces AS (
    SELECT id_workflow_instancia, list(evento ORDER BY id_tramitacao) AS codes
    FROM ({{coded_traces}}) GROUP BY id_processo, id_workflow_instancia
), routes AS (
    SELECT *, list_aggregate(
        list_filter(codes, lambda code, place: list_position(codes, code) = place),
        'string_agg', '>'
    ) AS route
    FROM traces
)
SELECT route, count(*) AS n_traces, count(*) / sum(count(*)) OVER () AS trace_share,
       avg(len(codes)) AS mean_length, min(id_workflow_instancia) AS example_workflow
FROM routes GROUP BY route
