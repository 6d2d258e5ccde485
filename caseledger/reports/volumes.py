"""Volume reports: totals, trends and spike detection."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from caseledger import defaults
from caseledger.functions.sql import literal
from caseledger.functions.times import EARLIEST_DAY
from caseledger.operators.activities import build_daily_series
from caseledger.operators.frames import aggregate, to_aliased_columns
from caseledger.operators.history import deduplicate_history
from caseledger.sources.tables import read_table

# A spike is a day with at least SPIKE_MIN_POSTINGS postings and more than SPIKE_FACTOR times the
# recent median for the same day of the week.
SPIKE_MIN_POSTINGS = 10
SPIKE_FACTOR = 3
SPIKE_BASELINE_WEEKS = 8


def totals_by_status(stored_history: DataFrame) -> DataFrame:
    """Count rows, cases and sub-events over a cube of work group, month and status.

    The ``all_*`` flags distinguish a rolled-up dimension from one whose value is null.
    """
    dimensions = ["GrupoTrabalho", "posting_month", "situacao"]
    deduped_df = deduplicate_history(
        stored_history, "GrupoTrabalho", "situacao", "id_processo", "QtdAgendas"
    )
    grouping_flags = {
        "all_groups": "grouping(GrupoTrabalho) = 1",
        "all_months": "grouping(posting_month) = 1",
        "all_statuses": "grouping(situacao) = 1",
    }
    measures = {
        "n_rows": "count(*)",
        "n_cases": "count(DISTINCT id_processo)",
        "n_subevents": "coalesce(sum(QtdAgendas), 0)",
    }
    cube = deduped_df.cube(*dimensions).agg(
        *to_aliased_columns(grouping_flags | measures)
    )
    return cube.selectExpr(*grouping_flags, *dimensions, *measures)


def compute_monthly_trend(stored_history: DataFrame) -> DataFrame:
    """Compute gap-filled monthly counts, growth, moving average and running total per work group."""
    deduped_df = deduplicate_history(stored_history, "GrupoTrabalho").filter(
        f"GrupoTrabalho IS NOT NULL AND posting_month >= {literal(EARLIEST_DAY)}"
    )
    monthly_counts = aggregate(
        deduped_df, ["GrupoTrabalho", "posting_month AS month"], n="count(*)"
    )
    next_month = "lead(month) OVER (PARTITION BY GrupoTrabalho ORDER BY month)"
    month_sequence = (
        "sequence(month, coalesce(add_months(next_month, -1), month), INTERVAL 1 MONTH)"
    )
    window_spec = "PARTITION BY GrupoTrabalho ORDER BY posting_month"
    return (
        monthly_counts.selectExpr("*", f"{next_month} AS next_month")
        .selectExpr("*", f"explode({month_sequence}) AS posting_month")
        .selectExpr(
            "GrupoTrabalho",
            "posting_month",
            "IF(posting_month = month, n, 0) AS n_rows",
        )
        .selectExpr(
            "*",
            f"try_divide(n_rows, lag(n_rows) OVER ({window_spec})) - 1 AS growth",
            f"avg(n_rows) OVER ({window_spec} ROWS 2 PRECEDING) AS mean_3_months",
            f"sum(n_rows) OVER ({window_spec}) AS running_total",
        )
    )


def flag_spikes(
    activities: DataFrame, cases: DataFrame, start: date, end: date
) -> DataFrame:
    """Flag daily posting spikes per work group in ``[start, end)`` against the ``usual`` baseline."""
    daily_counts = build_daily_series(
        activities, cases, start - timedelta(weeks=SPIKE_BASELINE_WEEKS), end
    )
    baseline_counts = f"""sort_array(collect_list(n_posted) OVER (
        PARTITION BY grupo_trabalho, weekday(report_day) ORDER BY report_day
        ROWS BETWEEN {SPIKE_BASELINE_WEEKS} PRECEDING AND 1 PRECEDING))"""
    lower_mid = (SPIKE_BASELINE_WEEKS - 1) // 2
    upper_mid = SPIKE_BASELINE_WEEKS // 2
    is_spike = f"n_posted >= {SPIKE_MIN_POSTINGS} AND n_posted > {SPIKE_FACTOR} * usual"
    return (
        daily_counts.selectExpr("*", f"{baseline_counts} AS earlier")
        .filter(f"report_day >= {literal(start)}")
        .selectExpr(
            "*", f"(get(earlier, {lower_mid}) + get(earlier, {upper_mid})) / 2 AS usual"
        )
        .selectExpr(
            "grupo_trabalho",
            "report_day",
            "n_posted",
            "usual",
            f"{is_spike} AS is_spike",
        )
    )


def status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals by work group, month and status, including all subtotals."""
    return totals_by_status(read_table(spark, data_dir, "stored_history"))


def volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each work group's monthly volume."""
    return compute_monthly_trend(read_table(spark, data_dir, "stored_history"))


def posting_spikes(
    spark: SparkSession, data_dir: str, year: int = defaults.REPORT_YEAR
) -> DataFrame:
    """Flag the days on which a work group posted far more than usual, such as bulk imports."""
    activities = read_table(spark, data_dir, "tramitacao")
    cases = read_table(spark, data_dir, "cad_processo")
    return flag_spikes(activities, cases, date(year, 1, 1), date(year + 1, 1, 1))
