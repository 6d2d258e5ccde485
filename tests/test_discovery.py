"""Tests for discovering a known process model from its traces."""

import random
from itertools import count, pairwise

import pytest

from caseledger.mining import discovery
from caseledger.schemas import ACTIVITIES
from tests.builders import make_activity, table, read_traces, write_test_tables
from tests.comparison import to_sorted_rows


def make_event_log(traces: list) -> list[dict]:
    activity_ids = count()
    return [
        make_activity(next(activity_ids), workflow=workflow_id, code=code)
        for workflow_id, trace in enumerate(traces)
        for code in trace
    ]


def test_discovers_known_process_with_choices_and_loops(spark):
    traces = ["ABD"] * 60 + ["ACD"] * 60 + ["ACCCD"] * 30 + ["ABEBD"] * 20
    deviating_traces = ["AXD", "DA", "A" + "BA" * 500]
    transitions_df = discovery.extract_transitions(
        table(spark, ACTIVITIES, make_event_log([*deviating_traces, *traces]))
    )
    model_df = discovery.discover_process_model(transitions_df)
    assert {row[:2]: row[2] for row in to_sorted_rows(model_df)} == {
        (None, "A"): "sequence",
        ("A", "B"): "choice",
        ("A", "C"): "choice",
        ("B", "D"): "choice",
        ("B", "E"): "choice",
        ("E", "B"): "loop",
        ("C", "C"): "loop",
        ("C", "D"): "choice",
        ("D", None): "sequence",
    }
    deviations_df = discovery.find_deviations(transitions_df, model_df).select(
        "id_workflow_instancia", "from_evento", "to_evento", "n_unusual_steps"
    )
    assert to_sorted_rows(deviations_df) == [
        (0, "A", "X", 2),
        (1, None, "D", 3),
        (2, "B", "A", 501),
    ]


def test_groups_equivalent_codes_into_choice_and_flags_rare_code(spark, tmp_path):
    traces = [["typo", "$CT"]] + [["PRZ", "$CT"]] * 90 + [["PUB", "$CT", "$CT"]] * 60
    tables_dir = write_test_tables(tmp_path, tramitacao=make_event_log(traces))
    result_df = discovery.workflow_model_discovery(spark, tables_dir)
    assert to_sorted_rows(result_df.select("row_kind", "move")) == [
        ("departure", "(start) -> typo"),
        ("model", "$CT -> $CT"),
        ("model", "$CT -> (end)"),
        ("model", "(start) -> [PRZ | PUB]"),
        ("model", "[PRZ | PUB] -> $CT"),
        ("precision", None),
    ]


def run_discovery(spark, directory, traces: list):
    tables_dir = write_test_tables(directory, tramitacao=make_event_log(traces))
    result_df = discovery.workflow_model_discovery(spark, tables_dir)
    model = dict(
        to_sorted_rows(
            result_df.filter("row_kind = 'model'").select("move", "construct")
        )
    )
    deviations_df = result_df.filter("row_kind = 'departure'").select(
        "id_workflow_instancia", "move"
    )
    return (
        model,
        to_sorted_rows(deviations_df),
        result_df.filter("row_kind = 'precision'").first().precision,
    )


def test_discovers_order_of_frequent_activities_and_flags_violations(spark, tmp_path):
    # The reversed pair is common enough that a frequency threshold alone would accept it.
    model, deviations, precision = run_discovery(
        spark, tmp_path, ["BAC"] * 8 + ["ABC"] * 92
    )
    assert {"A -> B", "B -> C"} <= model.keys() and "B -> A" not in model
    assert deviations == [(workflow_id, "B -> A") for workflow_id in range(8)]
    assert precision > 0.75


def test_strict_sequence_has_perfect_precision(spark, tmp_path):
    model, deviations, precision = run_discovery(
        spark, tmp_path, ["ACBD"] + ["ABCD"] * 99
    )
    assert model == {
        f"{a} -> {b}": "sequence" for a, b in pairwise(["(start)", *"ABCD", "(end)"])
    }
    assert (deviations, precision) == ([(0, "A -> C")], 1)


def test_labels_concurrent_activities_as_any_order(spark, tmp_path):
    model, deviations, _ = run_discovery(spark, tmp_path, ["ABCD", "ACBD"] * 50)
    assert (model["B -> C"], model["C -> B"], deviations) == (
        "any_order",
        "any_order",
        [],
    )


def test_random_event_log_has_zero_precision(spark, tmp_path):
    rng = random.Random(0)
    *_, precision = run_discovery(
        spark, tmp_path, [rng.choices("ABCDE", k=4) for _ in range(400)]
    )
    assert precision == pytest.approx(0)


def test_deviations_match_traces_that_fail_replay(spark, data_dir):
    result_df = discovery.workflow_model_discovery(spark, data_dir)
    model_edges = set(
        to_sorted_rows(
            result_df.filter("row_kind = 'model'").select("from_evento", "to_evento")
        )
    )
    choice_nodes = {node for node, _ in model_edges if node and node.startswith("[")}
    choice_by_code = {
        code: choice for choice in choice_nodes for code in choice[1:-1].split(" | ")
    }
    expected = []
    for trace_key, codes in read_traces(data_dir).items():
        transitions = pairwise(
            [None, *(choice_by_code.get(code, code) for code in codes), None]
        )
        if n_deviations := sum(
            transition not in model_edges for transition in transitions
        ):
            expected.append((*trace_key, n_deviations))
    deviations_df = result_df.filter("row_kind = 'departure'").select(
        "id_processo", "id_workflow_instancia", "n_unusual_steps"
    )
    assert to_sorted_rows(deviations_df) == sorted(expected)
