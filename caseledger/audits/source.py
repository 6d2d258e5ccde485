"""Data quality checks and late-arriving change metrics for the source activity log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caseledger.functions.events import IS_SUBEVENT, is_subevent_collated
from caseledger.functions.sql import matching_condition_names
from caseledger.functions.times import (
    days_between,
    is_plausible,
    month_of,
    plausible,
    seconds_between,
)
from caseledger.operators.changes import IS_DELETE
from caseledger.operators.frames import aggregate
from caseledger.operators.lookups import lookup, with_labels
from caseledger.operators.sequences import preceding, scan
from caseledger.schemas import ACTIVITY_COLUMNS, SourceTables
from caseledger.sources.snapshots import SnapshotStore
from caseledger.sources.tables import read_source, read_table
from caseledger.workspace import new_temp_path

_EARLIEST_ACTIVITY_TIME = (
    "least(data_hora_lan, ag_data_hora, prazo_data_inicio, cumprido_em)"
)

# Maps each rule name to a SQL predicate that is true when an activity violates the rule.
INTEGRITY_RULES = {
    "no_posting_time": "data_hora_lan IS NULL",
    "no_event": "evento IS NULL OR evento = ''",
    "unknown_case": "case_is_known IS NULL",
    "unknown_status": "id_tramitacao_situacao IS NOT NULL AND status_is_known IS NULL",
    "unknown_reason": "id_tramitacao_motivo IS NOT NULL AND reason_is_known IS NULL",
    "time_before_1900": f"NOT {is_plausible(_EARLIEST_ACTIVITY_TIME)}",
    "done_before_posted": f"{plausible('cumprido_em')} < data_hora_lan",
    "due_before_start": f"{plausible('ag_data_hora')} < prazo_data_inicio",
    "near_sub_code": f"NOT {IS_SUBEVENT} AND {is_subevent_collated('ltrim(evento)')}",
}

HELD_DAYS_CHOICES = (0, 7, 15, 30, 60, 90)


def with_failed_rules(source: SourceTables) -> DataFrame:
    """Add ``failed_rules`` to each activity, listing the ``INTEGRITY_RULES`` it violates."""
    cases_df = source.cases.selectExpr("pj AS id_processo", "true AS case_is_known")
    statuses_df = source.statuses.selectExpr(
        "id_tramitacao_situacao", "true AS is_known"
    )
    reasons_df = source.reasons.selectExpr("id_tramitacao_motivo", "true AS is_known")
    lookup_kwargs = {"spread_by": "id_tramitacao"}
    df = lookup(source.activities, cases_df, ["id_processo"], **lookup_kwargs)
    df = with_labels(
        df, statuses_df, status_is_known="id_tramitacao_situacao", **lookup_kwargs
    )
    df = with_labels(
        df, reasons_df, reason_is_known="id_tramitacao_motivo", **lookup_kwargs
    )
    return df.selectExpr(
        *ACTIVITY_COLUMNS,
        f"{matching_condition_names(INTEGRITY_RULES)} AS failed_rules",
    )


def quarantine_invalid_rows(source: SourceTables, store: SnapshotStore) -> DataFrame:
    """Publish the log partitioned by ``verdict`` (passed or quarantined); count rule failures."""
    validated_df = with_failed_rules(source).selectExpr(
        "*", "IF(size(failed_rules) = 0, 'passed', 'quarantined') AS verdict"
    )
    with store.publishing() as draft:
        written_df = draft.write("activities", validated_df, partition_by="verdict")
    agg_exprs = (
        f"""struct(
            '{rule}' AS rule_name,
            count_if(array_contains(failed_rules, '{rule}')) AS n_failed,
            min(IF(array_contains(failed_rules, '{rule}'), id_tramitacao, NULL)) AS first_id)"""
        for rule in INTEGRITY_RULES
    )
    quarantined_df = written_df.filter("verdict = 'quarantined'")
    return quarantined_df.selectExpr(f"inline(array({', '.join(agg_exprs)}))")


def find_duplicate_postings(
    activities_df: DataFrame, max_gap_seconds: int = 60
) -> DataFrame:
    """Return duplicate postings, with the first posting in each sequence as ``original_id``.

    Postings match on case, workflow, event code, assignee and note. A sequence continues while
    each matching posting is within ``max_gap_seconds`` of the previous one.
    """
    match_keys = [
        "id_processo",
        "id_workflow_instancia",
        "evento",
        "id_pessoa_atribuida",
        "note_digest",
    ]
    postings_df = activities_df.filter(
        f"id_processo IS NOT NULL AND {is_plausible('data_hora_lan')}"
    ).selectExpr("*", "unhex(sha2(texto, 256)) AS note_digest")
    is_duplicate = (
        f"data_hora_lan - previous_time <= INTERVAL {int(max_gap_seconds)} SECONDS"
    )
    sequenced_df = scan(
        postings_df,
        match_keys,
        ["data_hora_lan", "id_tramitacao"],
        {"previous_time": preceding("data_hora_lan")},
        {
            "original": preceding(
                f"IF({is_duplicate}, NULL, struct(id_tramitacao, data_hora_lan))"
            )
        },
    )
    return sequenced_df.filter(is_duplicate).selectExpr(
        "id_tramitacao",
        "original.id_tramitacao AS original_id",
        f"{seconds_between('original.data_hora_lan', 'data_hora_lan')} AS seconds_after",
    )


def count_late_changes(
    changes_df: DataFrame, thresholds: Sequence[int] = HELD_DAYS_CHOICES
) -> DataFrame:
    """Count late changes and the activities and months they affect, per ``held_days`` threshold.

    An activity or month is affected if its maximum change delay exceeds the threshold, so one
    maximum per entity avoids a distinct count for each threshold.
    """
    entities_expr = f"""array(
        struct('change' AS kind, change_id AS thing),
        struct('activity' AS kind, id_tramitacao AS thing),
        struct('month' AS kind, BIGINT(unix_date({month_of('data_hora_lan')})) AS thing))"""
    delays_df = changes_df.filter(
        f"NOT {IS_DELETE} AND {is_plausible('data_hora_lan')}"
    ).selectExpr(
        f"{days_between('data_hora_lan', 'changed_at')} AS age",
        f"inline({entities_expr})",
    )
    agg_exprs = (
        f"""struct(
            {days} AS held_days,
            count_if(kind = 'change' AND age > {days}) AS n_late,
            count_if(kind = 'activity' AND age > {days}) AS n_activities,
            count_if(kind = 'month' AND age > {days}) AS n_months,
            avg(IF(kind = 'change', INT(age > {days}), NULL)) AS late_share)"""
        for days in map(int, thresholds)
    )
    max_delays_df = aggregate(delays_df, ["kind", "thing"], age="max(age)")
    return max_delays_df.selectExpr(f"inline(array({', '.join(agg_exprs)}))")


def source_integrity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the activity log's lookup references and dates, and quarantine invalid rows."""
    store = SnapshotStore(spark, output or new_temp_path(spark, "checked-activities"))
    return quarantine_invalid_rows(read_source(spark, data_dir), store)


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate activities that were entered under different ids and inflate counts."""
    return find_duplicate_postings(read_table(spark, data_dir, "tramitacao"))


def holdback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes that arrive after each of several candidate holdback periods."""
    return count_late_changes(read_table(spark, data_dir, "activity_changes"))
