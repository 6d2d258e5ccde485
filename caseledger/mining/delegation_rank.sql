WITH RECURSIVE requests AS (
    SELECT id_pessoa_solicitante AS giver, id_pessoa_solicitada AS taker, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY giver) AS share
    FROM tramitacao WHERE giver != taker GROUP BY 1, 2
), people AS (
    SELECT person_id, count(*) OVER () AS n_people,
           person_id NOT IN (SELECT giver FROM requests) AS asks_nobody
    FROM (SELECT DISTINCT unnest([giver, taker]) AS person_id FROM requests)
), scores AS (
    SELECT 0 AS iteration, person_id, asks_nobody, 1 / n_people AS score FROM people
    UNION ALL
    SELECT own.iteration + 1, person_id, own.asks_nobody,
           0.15 / n_people + 0.85 * (
               coalesce(received, 0) + sum(if(own.asks_nobody, score, 0)) OVER () / n_people
           )
    FROM scores own
    JOIN people USING (person_id)
    LEFT JOIN (
        SELECT taker AS person_id, sum(score * share) AS received
        FROM requests JOIN scores ON scores.person_id = giver GROUP BY taker
    ) USING (person_id)
    WHERE own.iteration < 20
)
SELECT person_id,
       (SELECT coalesce(sum(n), 0) FROM requests WHERE taker = person_id)::BIGINT AS n_received,
       score
FROM scores WHERE iteration = 20
