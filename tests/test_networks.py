"""Graph and Markov chain algorithms, checked against dense NumPy reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from caseledger.mining.networks import delegation_rank
from caseledger.mining.traces import expected_remaining_steps
from caseledger.operators.graphs import connected_components, page_rank
from caseledger.operators.markov import compute_steps_to_absorption
from tests.builders import read_rows, table, read_traces
from tests.comparison import to_sorted_rows


def dense_page_rank(weights: dict[tuple[int, int], int]) -> dict[int, float]:
    nodes = sorted({node for edge in weights for node in edge})
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[nodes.index(source), nodes.index(target)] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = uniform = np.ones(len(nodes)) / max(len(nodes), 1)
    for _ in range(20):
        scores = 0.15 * uniform + 0.85 * scores @ transitions
    return dict(zip(nodes, scores))


def dense_expected_steps(counts: dict[tuple[str, str | None], int]) -> dict[str, float]:
    states = sorted({state for state, _ in counts})
    transitions = np.zeros((len(states), len(states)))
    totals = np.zeros(len(states))
    for (state, successor), n in counts.items():
        totals[states.index(state)] += n
        if successor is not None:
            transitions[states.index(state), states.index(successor)] = n
    return dict(
        zip(
            states,
            np.linalg.solve(np.diag(totals) - transitions, transitions.sum(axis=1)),
        )
    )


def test_connected_components_handles_long_chains_and_hubs(spark, as_if_large):
    nodes = random.Random(2).sample(range(-500, 500), 600)
    chain, star = nodes[:400], nodes[400:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star), (900, 900)]
    components = connected_components(
        table(spark, "source BIGINT, target BIGINT", edges)
    )
    expected = [
        (node, min(members))
        for members in (chain, star)
        for node in members
        if node != min(members)
    ]
    assert to_sorted_rows(components) == sorted(expected)


def test_page_rank_matches_reference_after_twenty_iterations_with_sinks_and_cycles(
    spark,
):
    weights = {
        (1, 2): 1,
        (2, 1): 1,
        (3, 1): 2,
        (3, 4): 5,
        (5, 4): 1,
        (5, 0): 3,
        (6, 3): 1,
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    ranked = page_rank(
        table(spark, "source BIGINT, target BIGINT, weight BIGINT", rows)
    )
    scores = {row.node: row.score for row in ranked.collect()}
    assert scores == pytest.approx(dense_page_rank(weights), rel=1e-12)


def test_delegation_rank(spark, data_dir):
    pairs = (
        (row["id_pessoa_solicitante"], row["id_pessoa_solicitada"])
        for row in read_rows(data_dir, "tramitacao")
    )
    requests = Counter(
        pair for pair in pairs if None not in pair and pair[0] != pair[1]
    )
    received = Counter(target for _, target in requests.elements())
    ranked = to_sorted_rows(delegation_rank(spark, data_dir))
    assert {person: score for person, _, score in ranked} == pytest.approx(
        dense_page_rank(requests), rel=1e-10
    )
    assert all(n_received == received[person] for person, n_received, _ in ranked)


def test_expected_remaining_steps(spark, data_dir):
    traces = read_traces(data_dir)
    counts = Counter(
        transition
        for codes in traces.values()
        for transition in pairwise([*codes, None])
    )
    totals = Counter(code for code, _ in counts.elements())
    result = to_sorted_rows(expected_remaining_steps(spark, data_dir))
    assert {row[0]: row[3] for row in result} == pytest.approx(
        dense_expected_steps(counts), rel=1e-10
    )
    for code, n_rows, end_share, _ in result:
        assert (n_rows, end_share) == (totals[code], counts[code, None] / totals[code])


def test_steps_to_absorption_match_reference_above_direct_solver_limit(spark):
    rng = random.Random(3)
    codes = rng.choices(
        ["a", "b", "c", *map(str, range(30))], [100] * 3 + [1] * 30, k=3000
    )
    counts = Counter([*pairwise([*codes, "last", None])])
    rows = [(*transition, n) for transition, n in counts.items()]
    steps_df = compute_steps_to_absorption(
        table(spark, "state STRING, successor STRING, n BIGINT", rows), 10
    )
    steps = {row.state: row.steps for row in steps_df.collect()}
    assert steps == pytest.approx(dense_expected_steps(counts), rel=1e-8)
    assert steps["last"] == 0


@pytest.mark.parametrize("length", [50, 5000])
def test_steps_to_absorption_are_exact_for_linear_chain(spark, length):
    codes = random.Random(1).sample(range(length), length)
    rows = [(*transition, 1) for transition in pairwise([*codes, None])]
    steps_df = compute_steps_to_absorption(
        table(spark, "state INT, successor INT, n BIGINT", rows)
    )
    steps = {row.state: row.steps for row in steps_df.collect()}
    assert steps == pytest.approx({code: n for n, code in enumerate(reversed(codes))})
