"""Reports on activity turnaround time, from posting to completion."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, product

from caseledger import defaults
from caseledger.functions.sql import literal, literals
from caseledger.functions.times import (
    EARLIEST_DAY,
    days_between,
    hours_between,
    in_range,
    midnight,
    month_of,
)
from caseledger.operators.activities import filter_posted_between, with_work_group
from caseledger.operators.frames import aggregate
from caseledger.operators.percentiles import compute_exact_percentiles
from caseledger.sources.tables import read_table

PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def compute_turnaround_times(
    activities: DataFrame, cases: DataFrame, today: date
) -> DataFrame:
    """Return activities completed between posting and ``today``, with ``hours`` and work group."""
    completed_activities = filter_posted_between(
        activities, EARLIEST_DAY, today
    ).filter(f"cumprido_em >= data_hora_lan AND cumprido_em < {midnight(today)}")
    hours = hours_between("data_hora_lan", "cumprido_em")
    return with_work_group(completed_activities, cases).selectExpr(
        "*", f"{hours} AS hours"
    )


def percentiles_by_event(turnaround_times: DataFrame) -> DataFrame:
    """Compute the mean and exact ``PERCENTILES`` of turnaround per work group and event code."""
    return compute_exact_percentiles(
        turnaround_times,
        ["grupo_trabalho", "evento"],
        "hours",
        spread_by="id_tramitacao",
        **PERCENTILES,
    ).withColumnsRenamed({"n_rows": "n_done", "mean": "mean_hours"})


def quantiles_by_month(turnaround_times: DataFrame) -> DataFrame:
    """Estimate turnaround ``PERCENTILES`` per work group and month in a single pass."""
    keys = ["grupo_trabalho", f"{month_of('data_hora_lan')} AS posting_month"]
    approx_percentiles = f"percentile_approx(hours, array({literals(PERCENTILES.values())}), {SKETCH_ACCURACY})"
    return (
        aggregate(
            turnaround_times, keys, n_done="count(*)", estimates=approx_percentiles
        )
        .selectExpr(
            "*", *(f"estimates[{i}] AS {name}" for i, name in enumerate(PERCENTILES))
        )
        .drop("estimates")
    )


def compute_survival_curves(
    activities: DataFrame, cases: DataFrame, today: date
) -> DataFrame:
    """Compute each work group's Kaplan-Meier estimate of the share still open after ``age_days``.

    Open activities are right-censored at their current age, so slow work is still accounted for.
    """
    is_completed = in_range("cumprido_em", EARLIEST_DAY, today)
    age = days_between(
        "data_hora_lan", f"IF({is_completed}, cumprido_em, {literal(today)})"
    )
    counts_by_age = aggregate(
        with_work_group(filter_posted_between(activities, EARLIEST_DAY, today), cases),
        ["grupo_trabalho", f"greatest({age}, 0) AS age_days"],
        n="count(*)",
        n_done=f"count_if({is_completed})",
    )
    at_risk = "sum(n) OVER (PARTITION BY grupo_trabalho ORDER BY age_days DESC)"
    cumulative_window = Window.partitionBy("grupo_trabalho").orderBy("age_days")
    return (
        counts_by_age.selectExpr(
            "grupo_trabalho", "age_days", f"{at_risk} AS n_at_risk", "n_done"
        )
        .filter("n_done > 0")
        .withColumn(
            "open_share",
            product(expr("1 - n_done / n_at_risk")).over(cumulative_window),
        )
    )


def turnaround_percentiles(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Report exact percentiles of hours to completion per work group and event code."""
    activities = read_table(spark, data_dir, "tramitacao")
    cases = read_table(spark, data_dir, "cad_processo")
    return percentiles_by_event(compute_turnaround_times(activities, cases, today))


def approx_turnaround_quantiles(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Estimate the median and tail percentiles of hours to completion per work group and month."""
    activities = read_table(spark, data_dir, "tramitacao")
    cases = read_table(spark, data_dir, "cad_processo")
    return quantiles_by_month(compute_turnaround_times(activities, cases, today))


def completion_survival(
    spark: SparkSession, data_dir: str, today: date = defaults.TODAY
) -> DataFrame:
    """Estimate the share of activities still open by work group and age in days."""
    activities = read_table(spark, data_dir, "tramitacao")
    return compute_survival_curves(
        activities, read_table(spark, data_dir, "cad_processo"), today
    )
