"""Process discovery and conformance checking on workflow traces.

The model is a noise-filtered directly-follows graph: a *transition* between event codes is included
if it has enough support and does not contradict the dominant order. Codes with similar transitions
are clustered into one node. A null ``from_evento`` marks the start of a trace and a null
``to_evento`` its end. Support is counted in traces, so one huge workflow cannot dominate the model.
"""

import itertools
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from caseledger.functions.sql import literal, literals
from caseledger.mining.traces import TRACE_KEY, scan_traces, select_trace_rows
from caseledger.operators.frames import (
    aggregate,
    with_columns,
    union_by_name,
    with_total,
)
from caseledger.operators.lookups import lookup
from caseledger.operators.sequences import overall, preceding
from caseledger.sources.snapshots import SnapshotStore
from caseledger.sources.tables import read_table
from caseledger.workspace import materialize, new_temp_path

# Codes that occur in a smaller share of traces are treated as noise.
MIN_CODE_SHARE = 0.01

# Minimum share of all occurrences for a code to be clustered. Caps the candidates at 400.
MIN_CLUSTERED_SHARE = 0.0025

# Two codes are unordered below the weak threshold, and ordered at or above the strong one.
WEAK_DEPENDENCY, STRONG_DEPENDENCY = 0.5, 0.8

_TRACE_KEY_SQL = ", ".join(TRACE_KEY)
_TRANSITION_KEY = ("from_evento", "to_evento")
_TRANSITION_LABEL = (
    "coalesce(from_evento, '(start)') || ' -> ' || coalesce(to_evento, '(end)')"
)


def extract_transitions(activities: DataFrame) -> DataFrame:
    """Return each trace's distinct transitions with their count (``n_steps``) and ``first_id``."""
    trace_rows = scan_traces(
        select_trace_rows(activities),
        {"previous": preceding("evento"), "last_id": overall("max", "id_tramitacao")},
    )
    steps = trace_rows.selectExpr(
        "*", "stack(2, previous, evento, evento, NULL) AS (from_evento, to_evento)"
    ).filter("to_evento IS NOT NULL OR id_tramitacao = last_id")
    return aggregate(
        steps,
        [*TRACE_KEY, *_TRANSITION_KEY],
        n_steps="count(*)",
        first_id="min(id_tramitacao)",
    )


def find_code_clusters(
    transitions: DataFrame, max_distance: float = 0.25
) -> list[list[str]]:
    """Cluster frequent codes that have similar predecessor and successor distributions.

    ``max_distance`` limits the total variation distance between two distributions, after correcting
    for sampling noise. Clustering is agglomerative: the closest clusters are merged first.
    """
    graph = materialize(aggregate(transitions, _TRANSITION_KEY, n="count(*)"))
    code_counts = aggregate(graph, ["to_evento AS code"], n="sum(n)")
    n_occurrences, n_traces = code_counts.selectExpr(
        "sum(n)", "sum(IF(code IS NULL, n, 0))"
    ).first()
    min_support = max(
        MIN_CODE_SHARE * (n_traces or 0), MIN_CLUSTERED_SHARE * (n_occurrences or 0)
    )
    frequent_codes = code_counts.filter(
        f"code IS NOT NULL AND n >= {literal(min_support)}"
    ).collect()
    codes = [
        row.code for row in sorted(frequent_codes, key=lambda row: (-row.n, row.code))
    ]
    # Index 0 groups all rare codes; the last index represents the start or end of a trace.
    index_exprs = [
        f"coalesce(array_position(array({literals(codes)}), {column}), -1)"
        for column in _TRANSITION_KEY
    ]
    counts = np.zeros((len(codes) + 2, len(codes) + 2))
    for source, target, n in aggregate(graph, index_exprs, n="sum(n)").collect():
        counts[source, target] = n

    @cache
    def cluster_distance(pair: tuple[tuple[int, ...], ...]) -> float:
        histogram_pairs = (
            [matrix[list(cluster)].sum(axis=0) for cluster in pair]
            for matrix in (counts, counts.T)
        )
        return max(_excess_variation(*histograms) for histograms in histogram_pairs)

    clusters = [(index,) for index in range(1, len(codes) + 1)]
    while len(clusters) > 1:
        closest = min(itertools.combinations(clusters, 2), key=cluster_distance)
        if cluster_distance(closest) > max_distance:
            break
        clusters = [cluster for cluster in clusters if cluster not in closest] + [
            closest[0] + closest[1]
        ]
    return [
        [codes[index - 1] for index in sorted(cluster)]
        for cluster in clusters
        if len(cluster) > 1
    ]


def collapse_code_clusters(
    transitions: DataFrame, clusters: list[list[str]]
) -> DataFrame:
    """Re-aggregate transitions with each code cluster merged into one node, ``[A | B | ...]``."""
    label_by_code = {
        code: _cluster_label(cluster) for cluster in clusters for code in cluster
    }
    label_map = f"map({literals(itertools.chain(*label_by_code.items()))})"
    node_exprs = (
        f"coalesce({label_map}[{column}], {column}) AS {column}"
        for column in _TRANSITION_KEY
    )
    return aggregate(
        transitions,
        [*TRACE_KEY, *node_exprs],
        n_steps="sum(n_steps)",
        first_id="min(first_id)",
    )


def discover_process_model(
    transitions: DataFrame,
    min_code_share: float = MIN_CODE_SHARE,
    min_transition_share: float = 0.05,
) -> DataFrame:
    """Return the model's transitions with ``construct``, ``dependency`` and outgoing ``share``.

    ``dependency`` is the Heuristics Miner measure (Weijters et al., 2006). It ranges from 1 (the
    reverse transition never occurs) through 0 (the codes occur in either order) to -1.

    Both codes of a transition must occur in at least ``min_code_share`` of traces. The transition
    must account for at least ``min_transition_share`` of its source's outgoing or its target's
    incoming transitions and, unless it is a loop, must not oppose a strong dependency. Each code's
    most frequent incoming and outgoing transitions are also kept, so no frequent code is isolated.
    ``construct`` is ``loop`` if the transition mostly revisits a code already seen in the trace,
    otherwise ``any_order``, ``choice`` (one of several outgoing transitions) or ``sequence``.
    """
    is_first_visit = (
        f"first_id = min(first_id) OVER (PARTITION BY {_TRACE_KEY_SQL}, to_evento)"
    )
    graph = materialize(
        aggregate(
            transitions.selectExpr("*", f"{is_first_visit} AS is_first_visit"),
            _TRANSITION_KEY,
            n_traces="count(*)",
            n_first_visits="count_if(is_first_visit)",
        )
    )
    code_counts = aggregate(graph, ["to_evento AS code"], n="sum(n_first_visits)")
    # Every trace reaches the end node once, so the maximum count is the total number of traces.
    rare_codes = with_total(code_counts, "max(n)").filter(
        f"n < {literal(min_code_share)} * total"
    )
    for column in _TRANSITION_KEY:
        graph = graph.join(
            rare_codes.selectExpr(f"code AS {column}"), column, "left_anti"
        )
    pair_key = "sort_array(array(from_evento, to_evento)), IF(to_evento IS NULL, 0, 1)"
    pair_total = f"sum(n_traces) OVER (PARTITION BY {pair_key})"
    graph = with_columns(
        graph,
        dependency=f"(2 * n_traces - {pair_total}) / ({pair_total} + 1)",
        is_loop="2 * n_first_visits < n_traces",
        has_loop=f"bool_or(2 * n_first_visits < n_traces) OVER (PARTITION BY {pair_key})",
    )
    exit_count = "IF(from_evento = to_evento, 0, n_traces)"
    node_totals = ", ".join(
        f"sum(n_traces) OVER (PARTITION BY {column})" for column in _TRANSITION_KEY
    )
    is_in_model = f"""
        n_traces >= {literal(min_transition_share)} * least({node_totals})
            AND (is_loop OR dependency > -{literal(STRONG_DEPENDENCY)})
        OR {exit_count} = max({exit_count}) OVER (PARTITION BY from_evento)
        OR n_first_visits = max(n_first_visits) OVER (PARTITION BY to_evento)"""
    construct = f"""CASE
        WHEN is_loop THEN 'loop'
        WHEN NOT has_loop AND abs(dependency) < {literal(WEAK_DEPENDENCY)} THEN 'any_order'
        WHEN count(*) OVER (PARTITION BY from_evento) > 1 THEN 'choice'
        ELSE 'sequence' END"""
    return (
        with_columns(graph, is_usual=is_in_model)
        .filter("is_usual")
        .selectExpr(
            *_TRANSITION_KEY,
            f"{construct} AS construct",
            "n_traces",
            "n_traces / sum(n_traces) OVER (PARTITION BY from_evento) AS share",
            "dependency",
        )
    )


def measure_precision(model: DataFrame, clusters: list[list[str]]) -> DataFrame:
    """Return one row with the model's ``precision``: how tightly it constrains the next code.

    Precision is 1 if each node allows a single next code, and 0 if it allows every code in the
    model, as happens for an unordered log. Nodes are weighted by their outgoing trace counts.
    """
    cluster_sizes = literals(
        value
        for cluster in clusters
        for value in (_cluster_label(cluster), len(cluster))
    )
    edges = with_columns(
        model,
        n_codes=f"coalesce((map({cluster_sizes})::MAP<STRING, INT>)[to_evento], 1)",
    )
    target_count = (
        edges.select("to_evento", "n_codes").distinct().selectExpr("sum(n_codes)")
    )
    nodes = aggregate(
        edges, ["from_evento"], n_allowed="sum(n_codes)", weight="sum(n_traces)"
    )
    # Traces are never empty, so the start node cannot lead directly to the end node.
    n_alternatives = "n_targets - IF(from_evento IS NULL, 2, 1)"
    return nodes.withColumn("n_targets", target_count.scalar()).selectExpr(
        f"1 - sum(weight * (n_allowed - 1) / greatest({n_alternatives}, 1)) / sum(weight) AS precision"
    )


def find_deviations(transitions: DataFrame, model: DataFrame) -> DataFrame:
    """Return non-conforming traces with their first deviating transition and their ``fitness``.

    Fitness is the share of a trace's steps, including start and end, that the model allows.
    """
    transition_expr = f"struct({', '.join(_TRANSITION_KEY)}) AS move"
    flagged_transitions = lookup(
        transitions.selectExpr("*", transition_expr),
        model.selectExpr(transition_expr, "true AS is_usual"),
        ["move"],
        spread_by="first_id",
    )
    traces = aggregate(
        flagged_transitions,
        TRACE_KEY,
        first_unusual="min(IF(is_usual, NULL, struct(first_id, to_evento IS NULL, move)))",
        n_unusual_steps="sum(IF(is_usual, 0, n_steps))",
        fitness="sum(IF(is_usual, n_steps, 0)) / sum(n_steps)",
    )
    return traces.filter("n_unusual_steps > 0").selectExpr(
        "first_unusual.move.*",
        "id_processo",
        "id_workflow_instancia",
        "first_unusual.first_id AS id_tramitacao",
        "n_unusual_steps",
        "fitness",
    )


def workflow_model_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Discover the process model, including choices and loops, and list deviating workflows.

    The model, its precision and the deviations are published as separate tables and returned as
    one DataFrame, distinguished by ``row_kind``.
    """
    transitions = materialize(
        extract_transitions(read_table(spark, data_dir, "tramitacao"))
    )
    if clusters := find_code_clusters(transitions):
        transitions = materialize(collapse_code_clusters(transitions, clusters))
    with SnapshotStore(
        spark, output or new_temp_path(spark, "workflow-model")
    ).publishing() as snapshot:
        model = snapshot.write("model", discover_process_model(transitions))
        precision = snapshot.write("precision", measure_precision(model, clusters))
        deviations = snapshot.write("departures", find_deviations(transitions, model))
    return union_by_name(
        [
            model.selectExpr(
                "'model' AS row_kind", f"{_TRANSITION_LABEL} AS move", "*"
            ),
            precision.selectExpr("'precision' AS row_kind", "*"),
            deviations.selectExpr(
                "'departure' AS row_kind", f"{_TRANSITION_LABEL} AS move", "*"
            ),
        ]
    )


def _cluster_label(cluster: list[str]) -> str:
    return f"[{' | '.join(cluster)}]"


def _excess_variation(counts_a: np.ndarray, counts_b: np.ndarray) -> float:
    """Return the total variation distance between two histograms, minus expected sampling noise."""
    n, m = counts_a.sum(), counts_b.sum()
    pooled_probs = (counts_a + counts_b) / (n + m)
    sampling_noise = np.sqrt(
        2 / np.pi * pooled_probs * (1 - pooled_probs) * (1 / n + 1 / m)
    )
    return (np.abs(counts_a / n - counts_b / m) - sampling_noise).sum() / 2
