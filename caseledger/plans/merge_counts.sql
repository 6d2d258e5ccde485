WITH lines AS (
    SELECT run_id, [id_tramitacao, id_workflow_instancia] AS pair
    FROM (FROM extract_rows UNION ALL BY NAME FROM stored_history)
), runs AS (
    SELECT run_id, count(*) AS rows_extracted FROM extract_rows GROUP BY ALL
), sizes AS (
    SELECT *,
           (SELECT count(DISTINCT pair) FROM lines l WHERE l.run_id IS NULL OR l.run_id < r.run_id)
               AS keys_before,
           (SELECT count(DISTINCT pair) FROM lines l WHERE l.run_id IS NULL OR l.run_id <= r.run_id)
               AS rows_kept,
           run_id = min(run_id) OVER () AS is_first,
           (SELECT count(*) FROM stored_history) AS stored_rows
    FROM runs r
)
SELECT run_id, rows_extracted,
       rows_extracted + if(is_first, stored_rows, keys_before) AS rows_read,
       rows_kept, rows_read - rows_kept AS rows_removed, rows_kept - keys_before AS keys_new
FROM sizes
