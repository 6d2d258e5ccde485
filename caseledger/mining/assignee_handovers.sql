WITH steps AS (
    SELECT (id_processo, id_workflow_instancia) AS trace, id_pessoa_atribuida AS from_person,
           lead(id_pessoa_atribuida) OVER (
               PARTITION BY id_processo, id_workflow_instancia ORDER BY id_tramitacao
           ) AS to_person
    FROM tramitacao
    WHERE id_processo IS NOT NULL AND id_workflow_instancia IS NOT NULL
      AND id_pessoa_atribuida IS NOT NULL
), pairs AS (
    SELECT from_person, to_person, count(*) AS n_handovers, count(DISTINCT trace) AS n_traces
    FROM steps WHERE from_person != to_person GROUP BY ALL
)
SELECT pairs.*, coalesce(back.n_handovers, 0) AS n_returned
FROM pairs LEFT JOIN pairs back
  ON back.from_person = pairs.to_person AND back.to_person = pairs.from_person
