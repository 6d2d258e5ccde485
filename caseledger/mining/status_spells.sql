WITH marked AS (
    SELECT *, op = 'D' OR lag(op, 1, 'D') OVER feed = 'D'
              OR id_tramitacao_situacao IS DISTINCT FROM lag(id_tramitacao_situacao) OVER feed
              AS is_boundary
    FROM (SELECT DISTINCT * FROM activity_changes)
    WINDOW feed AS (PARTITION BY id_tramitacao ORDER BY change_id)
), numbered AS (
    SELECT *, count(*) FILTER (is_boundary) OVER (PARTITION BY id_tramitacao ORDER BY change_id)
        AS spell
    FROM marked
), spells AS (
    SELECT *, count(*) OVER (PARTITION BY id_tramitacao, spell) AS n_changes
    FROM numbered QUALIFY is_boundary
)
SELECT change_id, id_tramitacao, id_tramitacao_situacao, changed_at AS started_at,
       lead(changed_at) OVER (PARTITION BY id_tramitacao ORDER BY change_id) AS ended_at, n_changes
FROM spells QUALIFY op != 'D'
