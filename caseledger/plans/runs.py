"""Build monthly windows and extracts for a batch of run requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseledger.functions.sql import literal
from caseledger.functions.times import day_of, month_of
from caseledger.operators import rollup
from caseledger.operators.activities import (
    count_daily_postings,
    filter_posted_between,
    with_work_group,
)
from caseledger.operators.frames import aggregate
from caseledger.operators.lookups import broadcast_if_small
from caseledger.schemas import HISTORY_COLUMNS, SourceTables
from caseledger.scope import DEFAULT_LAG_DAYS, DEFAULT_START_DATE
from caseledger.sources.snapshots import SnapshotStore
from caseledger.sources.tables import read_source, read_table
from caseledger.workspace import new_temp_path


def validate_runs(runs: DataFrame) -> DataFrame:
    """Apply defaults to each request, compute ``cutoff`` and record any error in ``problem``.

    Applies the same rules as ``ExtractScope`` to a table of requests.
    """
    lag_days = f"greatest(coalesce(exclude_last_days, {DEFAULT_LAG_DAYS}), 0)"
    return runs.selectExpr(
        "run_id",
        f"coalesce(start_date, {literal(DEFAULT_START_DATE)}) AS start_date",
        f"date_sub(run_date, {lag_days}) AS cutoff",
        "array_distinct(array_compact(coalesce(work_groups, array()))) AS work_groups",
    ).selectExpr(
        "*",
        """CASE WHEN cutoff <= start_date THEN 'empty_range'
                WHEN size(work_groups) = 0 THEN 'no_groups' END AS problem""",
    )


def build_run_windows(runs: DataFrame) -> DataFrame:
    """Return one row per request and monthly window; invalid requests get one null-window row."""
    months = (
        "sequence(trunc(start_date, 'MONTH'), date_sub(cutoff, 1), INTERVAL 1 MONTH)"
    )
    return (
        validate_runs(runs)
        .selectExpr(
            "*", f"explode_outer(IF(problem IS NULL, {months}, NULL)) AS window_start"
        )
        .selectExpr(
            "run_id",
            "window_start",
            "IF(problem IS NULL, least(add_months(window_start, 1), cutoff), NULL) AS window_end",
            "problem",
            "work_groups",
        )
    )


def count_window_activities(
    runs: DataFrame, activities: DataFrame, cases: DataFrame
) -> DataFrame:
    """Return each run window with ``n_activities``, the number of activities it reads."""
    windows = build_run_windows(runs)
    daily_counts = count_daily_postings(
        activities, cases, *_get_overall_range(windows)
    ).selectExpr("*", f"{month_of('report_day')} AS window_start")
    group_windows = windows.selectExpr(
        "*", "explode_outer(work_groups) AS grupo_trabalho"
    )
    return aggregate(
        group_windows.join(daily_counts, ["grupo_trabalho", "window_start"], "left"),
        ["run_id", "window_start", "window_end"],
        n_activities="sum(IF(report_day < window_end, n_posted, 0)) FILTER (WHERE problem IS NULL)",
        problem="max(problem)",
    )


def extract_runs(source: SourceTables, runs: DataFrame) -> DataFrame:
    """Extract history rows for each valid ``run_id`` in a single pass over the activity log.

    Runs share most of their windows because only a run's last month is truncated. Each distinct
    window is therefore aggregated once and then joined to every run that requested it.
    """
    windows = build_run_windows(runs).filter("problem IS NULL")
    distinct_windows = windows.selectExpr(
        "window_start AS posting_month", "window_end"
    ).distinct()
    grouped_activities = rollup.assign_activity_groups(
        filter_posted_between(source.activities, *_get_overall_range(windows))
    )
    window_activities = grouped_activities.join(
        broadcast_if_small(distinct_windows), "posting_month"
    ).filter(f"{day_of('data_hora_lan')} < window_end")
    summaries = rollup.summarize(window_activities, [*rollup.GROUP_KEY, "window_end"])
    enriched_summaries = with_work_group(
        summaries, source.cases, how="inner", spread_by="ID"
    )
    requests = windows.selectExpr(
        "run_id", "window_end", "explode(work_groups) AS GrupoTrabalho"
    )
    return (
        rollup.build_history_rows(enriched_summaries, source, "window_end")
        .join(broadcast_if_small(requests), ["window_end", "GrupoTrabalho"])
        .selectExpr("run_id", *HISTORY_COLUMNS)
    )


def publish_run_extracts(
    source: SourceTables, runs: DataFrame, store: SnapshotStore
) -> DataFrame:
    """Publish ``extracts`` partitioned by run, and ``rejected_runs`` with validation errors."""
    with store.publishing() as draft:
        draft.set_aside(
            "rejected_runs", validate_runs(runs).filter("problem IS NOT NULL")
        )
        return draft.write(
            "extracts", extract_runs(source, runs), partition_by="run_id"
        )


def _get_overall_range(windows: DataFrame) -> tuple[date, date]:
    """Collect the date range covering all windows, for predicate pushdown on the activity log."""
    start, end = windows.selectExpr("min(window_start)", "max(window_end)").first()
    return start or DEFAULT_START_DATE, end or DEFAULT_START_DATE


def month_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run request, split it into monthly windows and count activities per window."""
    return count_window_activities(
        read_table(spark, data_dir, "refresh_runs"),
        read_table(spark, data_dir, "tramitacao"),
        read_table(spark, data_dir, "cad_processo"),
    )


def multi_run_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract all requested runs in one batch, each with its own date range and work groups."""
    store = SnapshotStore(spark, output or new_temp_path(spark, "run-extracts"))
    runs = read_table(spark, data_dir, "refresh_runs")
    return publish_run_extracts(read_source(spark, data_dir), runs, store)
