"""Graph algorithms built on joins and aggregations. No step collects a node's adjacency list."""

from pyspark.sql import DataFrame

from caseledger.functions.sql import literal
from caseledger.operators.frames import aggregate, union_by_name
from caseledger.operators.lookups import lookup
from caseledger.workspace import materialize

CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, given undirected (``source``, ``target``) edges.

    A component's ID is its lowest node, which is omitted from the output. This is the alternating
    star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), whose
    iteration count grows logarithmically with path length.
    """
    oriented_edges = edges.filter("source != target").selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    oriented_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(
            _small_star(_large_star(oriented_edges), oriented_edges)
        )
    return oriented_edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the lowest node in its neighbourhood."""
    min_neighbours = aggregate(edges, ["high AS low"], lowest="min(low)")
    joined = lookup(
        edges, min_neighbours, ["low"], spread_by="high", no_larger_than=edges
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame, size_bound_df: DataFrame) -> DataFrame:
    """Reconnect each node and its lower neighbours to its lowest neighbour."""
    min_neighbours = aggregate(edges, ["high"], lowest="min(low)")
    joined = lookup(
        edges, min_neighbours, ["high"], spread_by="low", no_larger_than=size_bound_df
    )
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = aggregate(
        endpoints, ["node"], n_links="count(*)", has_lower="bool_or(is_high)"
    )
    return nodes.filter("has_lower AND n_links > 1").isEmpty()


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over (``source``, ``target``, ``weight``) edges.

    Returns ``node``, ``weight_in`` and ``score``. Scores start uniform and sum to 1. A sink (a node
    without outgoing edges) distributes its score over all nodes.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, sent, got)"
    )
    nodes = materialize(
        aggregate(endpoints, ["node"], weight_out="sum(sent)", weight_in="sum(got)")
    )
    n_nodes, n_sinks = nodes.selectExpr(
        "greatest(count(*), 1)", "count_if(weight_out = 0)"
    ).first()
    transitions = materialize(
        _build_transition_matrix(edges, nodes, n_nodes, n_sinks, damping)
    )

    initial_teleport = (1 - damping + damping * n_sinks / n_nodes) / n_nodes
    scores = nodes.selectExpr(
        "struct(node) AS giver", f"{literal(1 / n_nodes)} AS score"
    ).union(_build_teleport_row(nodes, initial_teleport))
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        contribs = lookup(
            transitions, scores, ["giver"], spread_by="taker", no_larger_than=nodes
        )
        scores = aggregate(contribs, ["taker AS giver"], score="sum(score * share)")
    return nodes.join(scores.selectExpr("giver.node", "score"), "node").drop(
        "weight_out"
    )


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, n_nodes: int, n_sinks: int, damping: float
) -> DataFrame:
    """Build the sparse transition matrix: ``taker`` receives ``share`` of the score of ``giver``.

    In addition to its incoming contributions, every node receives the same teleport term, which
    depends on the total score of the sinks. Collecting that total would trigger an action in every
    iteration. The next teleport term is a weighted sum of the current scores and teleport term, so
    it is stored as the score of a virtual null node, and iterations chain within one query plan.
    """
    out_weights = nodes.selectExpr("node AS source", "weight_out")
    sinks = nodes.filter("weight_out = 0").selectExpr(
        "node AS target", "true AS to_sink"
    )
    enriched_edges = lookup(edges, out_weights, ["source"], spread_by="target")
    enriched_edges = lookup(enriched_edges, sinks, ["target"], spread_by="source")
    edge_transitions = enriched_edges.selectExpr(
        "source",
        "target",
        f"{literal(damping)} * weight / weight_out AS share",
        "to_sink",
    )
    matrix_parts = [
        edge_transitions,
        edge_transitions.filter("to_sink").selectExpr(
            "source", f"share * {literal(damping / n_nodes)} AS share"
        ),
        nodes.selectExpr(
            "node AS source", f"{literal((1 - damping) / n_nodes)} AS share"
        ),
        nodes.selectExpr("node AS target", "1D AS share"),
        _build_teleport_row(nodes, damping * n_sinks / n_nodes).selectExpr(
            "score AS share"
        ),
    ]
    return aggregate(
        union_by_name(matrix_parts),
        ["struct(source AS node) AS giver", "struct(target AS node) AS taker"],
        share="sum(share)",
    )


def _build_teleport_row(nodes: DataFrame, score: float) -> DataFrame:
    query = f"SELECT struct(NULL AS node) AS giver, {literal(score)} AS score"
    return nodes.sparkSession.sql(query)
