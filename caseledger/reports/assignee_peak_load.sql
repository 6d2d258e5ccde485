WITH spans AS (
    FROM ({{plausible_activities}})
    WHERE id_pessoa_atribuida IS NOT NULL AND data_hora_lan < coalesce(cumprido_em, 'infinity')
), moves AS (
    SELECT id_pessoa_atribuida, data_hora_lan AS instant, 1 AS change FROM spans
    UNION ALL
    SELECT id_pessoa_atribuida, cumprido_em, -1 FROM spans WHERE cumprido_em IS NOT NULL
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY id_pessoa_atribuida ORDER BY instant) AS n_open
    FROM moves
)
SELECT id_pessoa_atribuida, count(*) FILTER (change = 1) AS n_activities,
       max(n_open)::BIGINT AS peak_open, first(instant ORDER BY n_open DESC, instant) AS peak_at
FROM levels GROUP BY ALL
