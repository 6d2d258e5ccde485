"""Estimate distinct cases, workflows and assignees for any month range from stored HLL sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseledger.functions.sql import literal
from caseledger.functions.times import is_plausible, month_of
from caseledger.operators.activities import with_work_group
from caseledger.operators.frames import aggregate
from caseledger.sources.snapshots import SnapshotStore
from caseledger.sources.tables import read_table
from caseledger.workspace import new_temp_path

DISTINCT_COUNT_COLUMNS = {
    "cases": "id_processo",
    "workflows": "id_workflow_instancia",
    "assignees": "id_pessoa_atribuida",
}

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def build_monthly_sketches(activities: DataFrame, cases: DataFrame) -> DataFrame:
    """Build HLL sketches of ``DISTINCT_COUNT_COLUMNS`` per work group and month.

    Each row also includes the exact ``n_activities`` count.
    """
    return aggregate(
        with_work_group(activities.filter(is_plausible("data_hora_lan")), cases),
        ["grupo_trabalho", f"{month_of('data_hora_lan')} AS posting_month"],
        n_activities="count(*)",
        **{
            name: f"hll_sketch_agg({column}, {SKETCH_BITS})"
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        },
    )


def estimate_distinct_counts(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate distinct counts by ``keys``. A value in several months or groups is counted once."""
    return aggregate(
        sketches,
        keys,
        n_activities="sum(n_activities)",
        **{
            f"n_{name}": f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in DISTINCT_COUNT_COLUMNS
        },
    )


def estimate_counts_for_range(
    sketches: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Estimate distinct counts per work group from ``first_month`` to ``last_month``, inclusive."""
    month_filter = f"posting_month BETWEEN {literal(first_month.replace(day=1))} AND {literal(last_month)}"
    return estimate_distinct_counts(sketches.filter(month_filter), ["grupo_trabalho"])


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish monthly sketches, and estimate distinct counts per month and year from them."""
    activities = read_table(spark, data_dir, "tramitacao")
    cases = read_table(spark, data_dir, "cad_processo")
    with SnapshotStore(
        spark, output or new_temp_path(spark, "sketches")
    ).publishing() as draft:
        sketches = draft.write("sketches", build_monthly_sketches(activities, cases))
    periods = "stack(2, 'month', posting_month, 'year', trunc(posting_month, 'YEAR'))"
    return estimate_distinct_counts(
        sketches.selectExpr("*", f"{periods} AS (period_kind, period_start)"),
        ["grupo_trabalho", "period_kind", "period_start"],
    )
