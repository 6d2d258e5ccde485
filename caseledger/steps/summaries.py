"""Steps that aggregate each workflow by month and build history rows from the summaries."""

from pyspark.sql import DataFrame, SparkSession

from caseledger.defaults import SCOPE
from caseledger.operators import rollup
from caseledger.schemas import HISTORY_COLUMNS
from caseledger.scope import ExtractScope
from caseledger.sources.tables import read_source


def _select_workflow_summaries(
    spark: SparkSession, data_dir: str, scope: ExtractScope, *columns: str
) -> DataFrame:
    """Select columns from the monthly workflow summaries. Spark prunes the unused ones."""
    return _project_summaries(
        rollup.build_group_summaries(read_source(spark, data_dir), scope), *columns
    )


def _select_labelled_summaries(
    spark: SparkSession, data_dir: str, scope: ExtractScope, *columns: str
) -> DataFrame:
    source = read_source(spark, data_dir)
    return _project_summaries(
        rollup.with_summary_labels(rollup.build_group_summaries(source, scope), source),
        *columns
    )


def _project_summaries(summaries: DataFrame, *columns: str) -> DataFrame:
    return summaries.filter("NOT standalone").selectExpr(
        "posting_month", "id_processo", "ID AS id_workflow_instancia", *columns
    )


def _build_history(
    spark: SparkSession, data_dir: str, scope: ExtractScope
) -> DataFrame:
    source = read_source(spark, data_dir)
    return rollup.build_history_rows(
        rollup.build_group_summaries(source, scope), source, "standalone"
    )


def group_workflow_month(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Count in-scope activities that have an event code, by month, case and workflow."""
    return _select_workflow_summaries(
        spark, data_dir, scope, "n_principals + QtdAgendas AS n_activities"
    )


def first_principal_id(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Return each group's minimum principal id, or null if it has only sub-events."""
    return _select_workflow_summaries(spark, data_dir, scope, "principal_id")


def having_principal(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Return the groups that have a principal and therefore produce a history row."""
    return rollup.filter_has_principal(first_principal_id(spark, data_dir, scope))


def subevent_count(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Count the sub-events in each group."""
    return _select_workflow_summaries(spark, data_dir, scope, "QtdAgendas")


def subevent_earliest_dates(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Return each group's earliest sub-event posting time, deadline start and deadline."""
    return _select_workflow_summaries(spark, data_dir, scope, *rollup.EARLIEST_TIMES)


def subevent_latest_dates(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Return each group's latest sub-event posting time, deadline start and deadline."""
    return _select_workflow_summaries(spark, data_dir, scope, *rollup.LATEST_TIMES)


def last_subevent_id(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Return each group's maximum sub-event id."""
    last_id_expr = "last_subevent.id_tramitacao AS last_subevent_id"
    return _select_workflow_summaries(spark, data_dir, scope, last_id_expr)


def last_reason_id(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Return the maximum id among each group's sub-events that have a reason."""
    return _select_workflow_summaries(
        spark, data_dir, scope, "last_reason.id_tramitacao AS last_reason_id"
    )


def join_first_principal(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Return the full record of the first principal for each group that has one."""
    principals = _select_workflow_summaries(spark, data_dir, scope, "principal.*")
    return principals.filter("id_tramitacao IS NOT NULL")


def join_last_subevent(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Return the status and person columns of each group's last sub-event, or null if none."""
    return _select_workflow_summaries(spark, data_dir, scope, "last_subevent.*")


def join_last_reason(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Return each group's last sub-event that has a reason, along with that reason."""
    return _select_workflow_summaries(spark, data_dir, scope, "last_reason.*")


def lookup_status(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Look up the status labels of each group's first principal and last sub-event."""
    return _select_labelled_summaries(
        spark, data_dir, scope, "principal_status", "subevent_status"
    )


def lookup_reason(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Look up the label of each group's last reason."""
    return _select_labelled_summaries(spark, data_dir, scope, "justificativa")


def coalesce_fallbacks(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Return the history columns that fall back to the principal's value, or to 0, when null."""
    return _build_history(spark, data_dir, scope).selectExpr(
        "id_tramitacao", "ID", "QtdAgendas", *rollup.PERSON_COLUMNS, "situacao"
    )


def project_workflow_rows(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Return the history rows built from monthly workflow summaries."""
    return (
        _build_history(spark, data_dir, scope)
        .filter("NOT standalone")
        .drop("standalone")
    )


def project_standalone_rows(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Return the history rows built from individual activities outside any workflow."""
    source = read_source(spark, data_dir)
    principals = rollup.assign_activity_groups(source.activities, scope).filter(
        "standalone"
    )
    scoped_principals = rollup.filter_to_work_groups(principals, source.cases, scope)
    return rollup.build_standalone_rows(scoped_principals, source.statuses)


def union_branches(
    spark: SparkSession, data_dir: str, scope: ExtractScope = SCOPE
) -> DataFrame:
    """Return both workflow and standalone history rows, labelled by ``row_kind``."""
    return _build_history(spark, data_dir, scope).selectExpr(
        "IF(standalone, 'standalone', 'workflow') AS row_kind", *HISTORY_COLUMNS
    )
