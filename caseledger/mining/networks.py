"""Graph analysis of cases linked by workflows and people linked by requests."""

from pyspark.sql import DataFrame, SparkSession

from caseledger.operators.frames import aggregate
from caseledger.operators.graphs import connected_components, page_rank
from caseledger.operators.lookups import lookup
from caseledger.sources.tables import read_table
from caseledger.workspace import materialize


def cluster_cases(activities: DataFrame, cases: DataFrame) -> DataFrame:
    """Assign each case to a connected component of cases linked by shared workflows.

    ``cluster_id`` is the component's lowest case ID and ``cluster_size`` its number of cases.
    """
    case_ids = cases.selectExpr("pj")
    workflow_activities = activities.filter(
        "id_workflow_instancia IS NOT NULL"
    ).selectExpr(
        "id_workflow_instancia AS workflow", "id_processo AS pj", "id_tramitacao"
    )
    # Nearly all workflows belong to a single case, so filter them out before shuffling pairs.
    workflows = aggregate(
        workflow_activities, ["workflow"], is_shared="min(pj) < max(pj)"
    )
    shared_workflows = materialize(workflows.filter("is_shared"))
    pairs = lookup(
        workflow_activities,
        shared_workflows,
        ["workflow"],
        spread_by="id_tramitacao",
        how="left_semi",
    )
    pairs = pairs.selectExpr("workflow", "pj").distinct()
    pairs = materialize(
        lookup(pairs, case_ids, ["pj"], spread_by="workflow", how="left_semi")
    )
    # Link each case to its workflow's lowest case ID to avoid generating all pairwise edges.
    min_case_ids = aggregate(pairs, ["workflow"], target="min(pj)")
    edges = lookup(pairs, min_case_ids, ["workflow"], spread_by="pj")
    components = connected_components(
        edges.selectExpr("pj AS source", "target")
    ).selectExpr("node AS pj", "component AS cluster_id")
    cluster_sizes = aggregate(components, ["cluster_id"], n_others="count(*)")
    clustered = case_ids.join(components, "pj", "left").selectExpr(
        "pj", "coalesce(cluster_id, pj) AS cluster_id"
    )
    return lookup(clustered, cluster_sizes, ["cluster_id"], spread_by="pj").selectExpr(
        "pj", "cluster_id", "coalesce(n_others, 0) + 1 AS cluster_size"
    )


def rank_delegates(activities: DataFrame) -> DataFrame:
    """Compute PageRank over the request graph for everyone who made or received a request."""
    requests = aggregate(
        activities.filter("id_pessoa_solicitante != id_pessoa_solicitada"),
        ["id_pessoa_solicitante AS source", "id_pessoa_solicitada AS target"],
        weight="count(*)",
    )
    return page_rank(requests).selectExpr(
        "node AS person_id", "weight_in AS n_received", "score"
    )


def linked_case_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cases that are linked by shared workflows, directly or transitively."""
    activities = read_table(spark, data_dir, "tramitacao")
    return cluster_cases(activities, read_table(spark, data_dir, "cad_processo"))


def delegation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score people by PageRank in the request graph to identify bottlenecks."""
    return rank_delegates(read_table(spark, data_dir, "tramitacao"))
