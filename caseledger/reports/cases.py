"""Analyst views of the activity log: labelled activities and per-case summaries."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from caseledger import defaults
from caseledger.functions.events import event_kind
from caseledger.functions.sql import literal
from caseledger.functions.times import is_plausible, midnight, month_of, plausible
from caseledger.operators.activities import with_work_group
from caseledger.operators.frames import aggregate
from caseledger.operators.lookups import with_labels
from caseledger.schemas import ACTIVITY_COLUMNS, SourceTables
from caseledger.sources.tables import read_source, read_table

DORMANT_AFTER = timedelta(days=90)

# The sketch overestimates by under 0.1% of the rows, well within the margin around this threshold.
HEAVY_HITTER_THRESHOLD = 0.0075
MAX_TRACKED_CASES = 2000


def label_activities(source: SourceTables) -> DataFrame:
    """Enrich each activity with its work group, event kind and its own status and reason labels."""
    lookup_options = {"spread_by": "id_tramitacao"}
    df = with_work_group(source.activities, source.cases)
    df = with_labels(
        df, source.statuses, situacao="id_tramitacao_situacao", **lookup_options
    )
    df = with_labels(
        df, source.reasons, justificativa="id_tramitacao_motivo", **lookup_options
    )
    return df.selectExpr(
        *ACTIVITY_COLUMNS,
        "grupo_trabalho",
        f"{event_kind()} AS event_kind",
        "situacao",
        "justificativa",
    )


def summarize_cases(source: SourceTables, today: date) -> DataFrame:
    """Return one row per registered case with its counts, latest activity and dormancy flag."""
    workflow_stats = aggregate(
        source.activities,
        ["id_processo", "id_workflow_instancia"],
        n_activities="count(*)",
        n_open=f"count_if({plausible('cumprido_em')} IS NULL)",
        last_posted=f"max({plausible('data_hora_lan')})",
        latest="max(struct(id_tramitacao, evento, id_tramitacao_situacao))",
    )
    case_stats = aggregate(
        workflow_stats,
        ["id_processo AS pj"],
        n_activities="sum(n_activities)",
        n_workflows="count(id_workflow_instancia)",
        n_open="sum(n_open)",
        last_posted="max(last_posted)",
        latest="max(latest)",
    )
    return with_labels(
        source.cases.join(case_stats, "pj", "left"),
        source.statuses,
        spread_by="pj",
        last_situacao="latest.id_tramitacao_situacao",
    ).selectExpr(
        "pj",
        "grupo_trabalho",
        *(
            f"coalesce({c}, 0) AS {c}"
            for c in ("n_activities", "n_workflows", "n_open")
        ),
        "last_posted",
        "latest.evento AS last_evento",
        "last_situacao",
        f"coalesce(last_posted < {midnight(today - DORMANT_AFTER)}, true) AS dormant",
    )


def heavy_cases_by_month(activities: DataFrame) -> DataFrame:
    """Find cases whose estimated share of a month's postings is at least ``HEAVY_HITTER_THRESHOLD``.

    Cases with 1% or more are always returned, and cases under 0.5% never are. Only one sketch per
    task and month is shuffled.
    """
    postings = activities.filter(
        f"id_processo IS NOT NULL AND {is_plausible('data_hora_lan')}"
    )
    monthly_top_k = aggregate(
        postings,
        [f"{month_of('data_hora_lan')} AS posting_month"],
        month_rows="count(*)",
        leaders=f"approx_top_k(id_processo, {int(2 / HEAVY_HITTER_THRESHOLD)}, {MAX_TRACKED_CASES})",
    )
    return (
        monthly_top_k.selectExpr("*", "inline(leaders) AS (id_processo, n_estimated)")
        .filter(f"n_estimated >= {literal(HEAVY_HITTER_THRESHOLD)} * month_rows")
        .selectExpr("posting_month", "id_processo", "month_rows", "n_estimated")
    )


def labelled_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity log enriched with work group, event kind and labels."""
    return label_activities(read_source(spark, data_dir))


def case_overview(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Report each case's activity volume and latest state, and flag dormant cases."""
    return summarize_cases(read_source(spark, data_dir), today)


def approx_heavy_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter cases in each month's postings."""
    return heavy_cases_by_month(read_table(spark, data_dir, "tramitacao"))
