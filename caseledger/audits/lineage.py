"""Row-level lineage from source activities to history rows and back."""

from pyspark.sql import DataFrame, SparkSession

from caseledger import defaults
from caseledger.functions.events import IS_SUBEVENT
from caseledger.functions.sql import literals, struct_of
from caseledger.functions.times import in_range, month_of
from caseledger.operators import rollup
from caseledger.operators.activities import filter_cases_by_work_group, with_work_group
from caseledger.operators.history import is_in_scope, deduplicate_history
from caseledger.operators.lookups import lookup
from caseledger.schemas import HISTORY_KEY, SourceTables
from caseledger.scope import ExtractScope
from caseledger.sources.tables import read_source, read_table


def trace_activity_lineage(source: SourceTables, scope: ExtractScope) -> DataFrame:
    """Return each activity's ``outcome`` and the ``history_id`` it contributes to, if any."""
    workflow_activities_df = rollup.assign_activity_groups(
        source.activities, scope
    ).filter("NOT standalone")
    first_principals_df = rollup.filter_has_principal(
        rollup.summarize(workflow_activities_df)
    ).selectExpr(
        "ID AS id_workflow_instancia", "id_processo", "posting_month", "principal_id"
    )
    cases_df = source.cases.selectExpr(
        "pj AS id_processo",
        f"coalesce(grupo_trabalho IN ({literals(scope.work_groups)}), false) AS is_chosen",
    )
    activities_df = source.activities.selectExpr(
        "*", f"{month_of('data_hora_lan')} AS posting_month"
    )
    activities_df = lookup(
        activities_df, cases_df, ["id_processo"], spread_by="id_tramitacao"
    )
    join_keys = ["id_workflow_instancia", "id_processo", "posting_month"]
    activities_df = lookup(
        activities_df, first_principals_df, join_keys, spread_by="id_tramitacao"
    )
    is_in_range = in_range("data_hora_lan", scope.range_start, scope.cutoff)
    outcome_expr = f"""CASE
        WHEN {is_in_range} IS NOT TRUE THEN 'out_of_range'
        WHEN is_chosen IS NULL THEN 'no_case'
        WHEN NOT is_chosen THEN 'other_group'
        WHEN evento IS NULL THEN 'no_event'
        WHEN id_workflow_instancia IS NULL AND {IS_SUBEVENT} THEN 'standalone_subevent'
        WHEN id_workflow_instancia IS NULL THEN 'standalone'
        WHEN principal_id IS NULL THEN 'no_principal'
        WHEN {IS_SUBEVENT} THEN 'subevent'
        WHEN id_tramitacao = principal_id THEN 'first_principal'
        ELSE 'later_principal' END"""
    history_id_expr = """CASE
        WHEN outcome = 'standalone' THEN id_tramitacao
        WHEN outcome IN ('subevent', 'first_principal', 'later_principal') THEN principal_id END"""
    return activities_df.selectExpr("*", f"{outcome_expr} AS outcome").selectExpr(
        "id_tramitacao", "outcome", f"{history_id_expr} AS history_id"
    )


def find_orphan_subevents(source: SourceTables, scope: ExtractScope) -> DataFrame:
    """Return sub-event groups with no principal, each with its workflow's previous history id."""
    # A workflow has at most one summary per month in range, so window partitions stay small.
    workflow_window = "OVER (PARTITION BY ID, id_processo ORDER BY posting_month)"
    return (
        rollup.build_group_summaries(source, scope)
        .filter("NOT standalone")
        .selectExpr(
            "*", f"last(principal_id, true) {workflow_window} AS earlier_history_id"
        )
        .filter("principal_id IS NULL")
        .selectExpr(
            "id_processo",
            "ID AS id_workflow_instancia",
            "posting_month",
            "QtdAgendas AS n_subevents",
            "last_subevent.id_tramitacao AS last_subevent_id",
            "MaiorDataLancamentoSUB AS last_posted",
            "earlier_history_id",
        )
    )


def find_stale_rows(
    history_df: DataFrame, source: SourceTables, scope: ExtractScope
) -> DataFrame:
    """Return in-scope history rows whose key is no longer extracted, each with its ``cause``."""
    in_scope_df = deduplicate_history(
        history_df, f"{is_in_scope(scope)} AS is_covered"
    ).filter("is_covered")
    activities_df = source.activities.selectExpr(
        "id_tramitacao",
        "id_processo",
        "id_workflow_instancia AS workflow",
        f"{in_range('data_hora_lan', scope.range_start, scope.cutoff)} IS TRUE AS is_in_range",
        f"{IS_SUBEVENT} IS FALSE AS is_principal",
    )
    summaries_df = rollup.filter_has_principal(
        rollup.build_group_summaries(source, scope)
    )
    key_expr = f"{struct_of(HISTORY_KEY)} AS key"
    source_keys_df = summaries_df.selectExpr(
        *rollup.get_history_expressions(HISTORY_KEY)
    ).selectExpr(key_expr)
    stale_df = in_scope_df.selectExpr("*", key_expr).join(
        source_keys_df, "key", "left_anti"
    )
    cause_expr = """CASE
        WHEN is_in_range IS NULL THEN 'deleted'
        WHEN workflow IS DISTINCT FROM id_workflow_instancia THEN 'workflow_changed'
        WHEN NOT is_in_range OR grupo_trabalho IS NULL THEN 'out_of_scope'
        WHEN NOT is_principal THEN 'not_principal'
        ELSE 'not_first' END"""
    selected_cases_df = filter_cases_by_work_group(source.cases, scope.work_groups)
    enriched_df = stale_df.join(activities_df, "id_tramitacao", "left")
    return with_work_group(
        enriched_df, selected_cases_df, spread_by="line_no"
    ).selectExpr(
        "line_no", "id_tramitacao", "id_workflow_instancia", f"{cause_expr} AS cause"
    )


def activity_lineage(
    spark: SparkSession, data_dir: str, scope: ExtractScope = defaults.SCOPE
) -> DataFrame:
    """Map each activity to its history row, or to the reason it is excluded from the extract."""
    return trace_activity_lineage(read_source(spark, data_dir), scope)


def orphan_subevents(
    spark: SparkSession, data_dir: str, scope: ExtractScope = defaults.SCOPE
) -> DataFrame:
    """Find sub-events excluded from the history because their month has no principal."""
    return find_orphan_subevents(read_source(spark, data_dir), scope)


def stale_history_rows(
    spark: SparkSession, data_dir: str, scope: ExtractScope = defaults.SCOPE
) -> DataFrame:
    """List history rows that the source no longer produces but merges retain, with the cause."""
    history_df = read_table(spark, data_dir, "stored_history")
    return find_stale_rows(history_df, read_source(spark, data_dir), scope)
