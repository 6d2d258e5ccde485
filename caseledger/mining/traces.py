"""Traces: the activities of one workflow on one case, in order of entry, across all months."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from caseledger.functions.events import IS_SUBEVENT
from caseledger.functions.times import hours_between, plausible
from caseledger.operators.frames import aggregate, with_columns, with_total
from caseledger.operators.markov import compute_steps_to_absorption
from caseledger.operators.percentiles import compute_exact_percentiles
from caseledger.operators.sequences import (
    WindowStep,
    following,
    preceding,
    scan,
    sum_before,
)
from caseledger.sources.tables import read_table
from caseledger.workspace import materialize

TRACE_KEY = ("id_workflow_instancia", "id_processo")


def select_trace_rows(activities: DataFrame, needs: str = "evento") -> DataFrame:
    """Select activities whose trace key and ``needs`` column are not null.

    Adds ``posted``, the posting timestamp where it is plausible.
    """
    is_complete = " AND ".join(
        f"{column} IS NOT NULL" for column in (*TRACE_KEY, needs)
    )
    return activities.filter(is_complete).selectExpr(
        "*", f"{plausible('data_hora_lan')} AS posted"
    )


def scan_traces(trace_rows: DataFrame, *phases: Mapping[str, WindowStep]) -> DataFrame:
    """Run ``scan`` over each trace in the output of ``select_trace_rows``."""
    return scan(trace_rows, TRACE_KEY, ["id_tramitacao"], *phases)


def attribute_subevents(activities: DataFrame) -> DataFrame:
    """Link each sub-event to the preceding principal event, with its sequence number and delay."""
    principal = (
        f"IF({IS_SUBEVENT}, NULL, struct(id_tramitacao, posted, subevents_before))"
    )
    trace_rows = scan_traces(
        select_trace_rows(activities),
        {"subevents_before": sum_before(f"INT({IS_SUBEVENT})")},
        {"principal": preceding(principal)},
    )
    return trace_rows.filter(IS_SUBEVENT).selectExpr(
        "id_tramitacao",
        "principal.id_tramitacao AS principal_id",
        "subevents_before - coalesce(principal.subevents_before, 0) + 1 AS subevent_no",
        f"{hours_between('principal.posted', 'posted')} AS hours_after",
    )


def count_transitions(activities: DataFrame) -> DataFrame:
    """Return the count, share and median elapsed hours for each pair of consecutive codes."""
    steps = materialize(
        scan_traces(
            select_trace_rows(activities),
            {"previous": preceding("struct(evento, posted)")},
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "id_tramitacao",
            "previous.evento AS from_evento",
            "evento AS to_evento",
            f"{hours_between('previous.posted', 'posted')} AS hours",
        )
    )
    transition_stats = compute_exact_percentiles(
        steps,
        ["from_evento", "to_evento"],
        "hours",
        spread_by="id_tramitacao",
        median_hours=0.5,
    )
    return transition_stats.selectExpr(
        "from_evento",
        "to_evento",
        "n_rows AS n_steps",
        "n_rows / sum(n_rows) OVER (PARTITION BY from_evento) AS step_share",
        "median_hours",
    )


def count_routes(activities: DataFrame) -> DataFrame:
    """Count traces per ``route``: a trace's distinct codes in order of first appearance."""
    trace_codes = aggregate(
        select_trace_rows(activities),
        [*TRACE_KEY, "evento"],
        first_id="min(id_tramitacao)",
        n="count(*)",
    )
    # Each trace now has one row per distinct code, which bounds collect_list for long traces.
    traces = aggregate(
        trace_codes,
        TRACE_KEY,
        route="array_join(sort_array(collect_list(struct(first_id, evento))).evento, '>')",
        length="sum(n)",
    )
    routes = materialize(
        aggregate(
            traces,
            ["route"],
            n_traces="count(*)",
            mean_length="avg(length)",
            example_workflow="min(id_workflow_instancia)",
        )
    )
    return with_total(routes, "sum(n_traces)").selectExpr(
        "route",
        "n_traces",
        "n_traces / total AS trace_share",
        "mean_length",
        "example_workflow",
    )


def count_handovers(activities: DataFrame) -> DataFrame:
    """Count handovers within traces for each pair of assignees, in both directions."""
    assigned = select_trace_rows(activities, needs="id_pessoa_atribuida")
    trace_rows = scan_traces(
        assigned, {"from_person": preceding("id_pessoa_atribuida")}
    )
    handovers = aggregate(
        trace_rows.filter("from_person != id_pessoa_atribuida"),
        ["from_person", "id_pessoa_atribuida AS to_person"],
        n_handovers="count(*)",
        n_traces=f"count(DISTINCT {', '.join(TRACE_KEY)})",
    )
    pair_window = (
        "PARTITION BY least(from_person, to_person), greatest(from_person, to_person)"
    )
    return with_columns(
        handovers, n_returned=f"sum(n_handovers) OVER ({pair_window}) - n_handovers"
    )


def estimate_remaining_steps(activities: DataFrame) -> DataFrame:
    """Estimate the number of activities left after each code, treating traces as a Markov chain."""
    trace_rows = scan_traces(
        select_trace_rows(activities), {"successor": following("evento")}
    )
    transitions = aggregate(trace_rows, ["evento AS state", "successor"], n="count(*)")
    return compute_steps_to_absorption(transitions).selectExpr(
        "state AS evento",
        "n_rows",
        "n_ends / n_rows AS end_share",
        "steps AS remaining_steps",
    )


def subevent_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sub-event to the latest preceding principal event in its workflow."""
    return attribute_subevents(read_table(spark, data_dir, "tramitacao"))


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and elapsed time of event transitions within workflows."""
    return count_transitions(read_table(spark, data_dir, "tramitacao"))


def workflow_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traces per workflow variant, meaning each distinct route through the event codes."""
    return count_routes(read_table(spark, data_dir, "tramitacao"))


def assignee_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handovers between assignees within workflows."""
    return count_handovers(read_table(spark, data_dir, "tramitacao"))


def expected_remaining_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many activities remain after each event code before a workflow ends."""
    return estimate_remaining_steps(read_table(spark, data_dir, "tramitacao"))
