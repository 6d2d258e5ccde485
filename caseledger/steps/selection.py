"""Steps that select the activities and cases in an extract's scope."""

from pyspark.sql import DataFrame, SparkSession

from caseledger.defaults import SCOPE
from caseledger.functions.events import event_kind
from caseledger.functions.times import midnight
from caseledger.operators.activities import (
    filter_cases_by_work_group,
    filter_posted_between,
    with_work_group,
)
from caseledger.operators.rollup import IN_WORKFLOW, is_standalone
from caseledger.schemas import ACTIVITY_COLUMNS
from caseledger.scope import ExtractScope
from caseledger.sources.tables import read_source, read_table


def settled_cutoff(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Return settled activities: those posted before the cutoff, where the lag window starts."""
    activities = read_table(spark, data_dir, "tramitacao")
    return activities.filter(f"data_hora_lan < {midnight(scope.cutoff)}")


def filter_posting_range(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Return activities posted from the first day of the start month up to the cutoff."""
    activities = read_table(spark, data_dir, "tramitacao")
    return filter_posted_between(activities, scope.range_start, scope.cutoff)


def filter_work_groups(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Return cases in the selected work groups."""
    return filter_cases_by_work_group(
        read_table(spark, data_dir, "cad_processo"), scope.work_groups
    )


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each activity as a principal, a sub-event, or neither if it has no event code."""
    activities = read_table(spark, data_dir, "tramitacao")
    return activities.selectExpr(
        "id_tramitacao", "evento", f"{event_kind()} AS event_kind"
    )


def filter_workflow_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activities that belong to a workflow."""
    return read_table(spark, data_dir, "tramitacao").filter(IN_WORKFLOW)


def filter_standalone_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return principals outside any workflow. Each produces its own history row."""
    return read_table(spark, data_dir, "tramitacao").filter(is_standalone())


def join_case_scope(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Return activities whose case is in one of the selected work groups."""
    return join_case_group(spark, data_dir, scope).drop("grupo_trabalho")


def join_case_group(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Inner join activities to cases in the selected work groups, adding the work group column."""
    source = read_source(spark, data_dir)
    scoped_cases = filter_cases_by_work_group(source.cases, scope.work_groups)
    return with_work_group(source.activities, scoped_cases, how="inner").selectExpr(
        *ACTIVITY_COLUMNS, "grupo_trabalho"
    )
