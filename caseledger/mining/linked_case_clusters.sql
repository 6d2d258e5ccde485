WITH RECURSIVE uses AS (
    SELECT DISTINCT pj, id_workflow_instancia FROM tramitacao JOIN cad_processo ON pj = id_processo
), links AS (
    SELECT DISTINCT a.pj, b.pj AS other FROM uses a JOIN uses b USING (id_workflow_instancia)
), reach(pj, other) AS (
    SELECT pj, pj FROM cad_processo
    UNION
    SELECT reach.pj, links.other FROM reach JOIN links ON links.pj = reach.other
)
SELECT pj, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY pj
