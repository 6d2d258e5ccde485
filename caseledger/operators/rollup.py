"""Aggregate the activity log into history rows.

A *group* is either one workflow's activities for a single case and month, or a standalone
principal. Its *summary* holds everything the history needs, including structs for its first
principal and last sub-event. The log is therefore scanned once with no self-join, and partial
aggregation reduces a workflow of any size to one row per task. Batch and streaming jobs share
the same steps:

    assign_activity_groups -> summarize -> build_history_rows
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseledger.functions.events import IS_SUBEVENT
from caseledger.functions.sql import struct_of
from caseledger.functions.times import month_of
from caseledger.operators.activities import (
    filter_cases_by_work_group,
    filter_posted_between,
    with_work_group,
)
from caseledger.operators.frames import aggregate
from caseledger.operators.lookups import can_broadcast, with_labels
from caseledger.schemas import ACTIVITY_COLUMNS, HISTORY_COLUMNS, SourceTables
from caseledger.scope import ExtractScope

# ``ID`` is a workflow id or, if ``standalone``, an activity id; the two id ranges can overlap.
# It comes first because Spark sorts fastest when the leading column has high cardinality.
GROUP_KEY = ("ID", "standalone", "id_processo", "posting_month")

# Size of a case in Spark's row format: header, case id and work group.
CASE_ROW_BYTES = 24

IN_WORKFLOW = "(id_workflow_instancia IS NOT NULL)"

# History columns taken from the principal's timestamps.
_PRINCIPAL_TIMES = {
    "MenorLancamentoPrincipal": "data_hora_lan",
    "FatalPrincipal": "ag_data_hora",
    "ContagemPrincipal": "prazo_data_inicio",
}

# History columns that hold a min or max over the sub-events, mapped to their source timestamps.
EARLIEST_TIMES = {
    "MenorDataLancamentoSUB": "data_hora_lan",
    "MenorContagemSUB": "prazo_data_inicio",
    "MenorFatalSUB": "ag_data_hora",
}
LATEST_TIMES = {
    "MaiorDataLancamentoSUB": "data_hora_lan",
    "MaiorContagemSUB": "prazo_data_inicio",
    "MaiorFatalSUB": "ag_data_hora",
}

# History columns taken from the last sub-event; each falls back to the principal when null.
PERSON_COLUMNS = {
    "IdPessoaAtribuida": "id_pessoa_atribuida",
    "IdPessoaSolicitante": "id_pessoa_solicitante",
    "IdPessoaSolicitada": "id_pessoa_solicitada",
    "CumpridoPor": "cumprido_por",
}

# Each struct starts with the activity id, so min and max select the first and last activity entered.
_PRINCIPAL_FIELDS = [
    name
    for name in ACTIVITY_COLUMNS
    if name not in ("id_processo", "id_workflow_instancia")
]
_SUBEVENT_FIELDS = ["id_tramitacao", "id_tramitacao_situacao", *PERSON_COLUMNS.values()]
_REASON_FIELDS = ["id_tramitacao", "id_tramitacao_motivo"]
_IS_SUBEVENT_WITH_REASON = "is_subevent AND id_tramitacao_motivo IS NOT NULL"

# ``principal_id`` duplicates a field of ``principal`` so jobs that only need ids can prune the struct.
_SUMMARY_AGGREGATES = {
    "principal_id": "min(IF(is_subevent, NULL, id_tramitacao))",
    "principal": f"min(IF(is_subevent, NULL, {struct_of(_PRINCIPAL_FIELDS)}))",
    "last_subevent": f"max(IF(is_subevent, {struct_of(_SUBEVENT_FIELDS)}, NULL))",
    "last_reason": f"max(IF({_IS_SUBEVENT_WITH_REASON}, {struct_of(_REASON_FIELDS)}, NULL))",
    "n_principals": "count_if(NOT is_subevent)",
    "QtdAgendas": "count_if(is_subevent)",
    **{
        name: f"min(IF(is_subevent, {time_col}, NULL))"
        for name, time_col in EARLIEST_TIMES.items()
    },
    **{
        name: f"max(IF(is_subevent, {time_col}, NULL))"
        for name, time_col in LATEST_TIMES.items()
    },
}

# Source expression for each history column. Unlisted columns are selected from the summary by name.
_HISTORY_EXPRESSIONS = {
    **{field: f"principal.{field}" for field in _PRINCIPAL_FIELDS},
    **{name: f"principal.{time_col}" for name, time_col in _PRINCIPAL_TIMES.items()},
    **{
        name: f"coalesce(last_subevent.{c}, principal.{c})"
        for name, c in PERSON_COLUMNS.items()
    },
    "id_tramitacao": "principal_id",
    "id_workflow_instancia": "IF(standalone, NULL, ID)",
    "GrupoTrabalho": "grupo_trabalho",
    "situacao": "coalesce(subevent_status, principal_status)",
}


def is_standalone(subevent_predicate: str = IS_SUBEVENT) -> str:
    """Return a SQL predicate matching principals outside any workflow."""
    return f"(NOT {IN_WORKFLOW} AND NOT {subevent_predicate})"


def assign_activity_groups(
    activities: DataFrame,
    scope: ExtractScope | None = None,
    subevent_predicate: str = IS_SUBEVENT,
) -> DataFrame:
    """Filter to activities eligible for the history, adding ``GROUP_KEY`` and ``is_subevent``.

    Drops activities with no event code or case, sub-events outside a workflow and, if a scope is
    given, activities posted outside its date range.
    """
    if scope:
        activities = filter_posted_between(activities, scope.range_start, scope.cutoff)
    return activities.filter(
        "evento IS NOT NULL AND id_processo IS NOT NULL"
        f" AND ({IN_WORKFLOW} OR {is_standalone(subevent_predicate)})"
    ).selectExpr(
        "*",
        "coalesce(id_workflow_instancia, id_tramitacao) AS ID",
        f"NOT {IN_WORKFLOW} AS standalone",
        f"{month_of('data_hora_lan')} AS posting_month",
        f"{subevent_predicate} AS is_subevent",
    )


def summarize(
    grouped_activities: DataFrame, keys: Sequence[str] = GROUP_KEY, **extra_aggs: str
) -> DataFrame:
    """Aggregate the output of ``assign_activity_groups`` by ``keys``, including any ``extra_aggs``."""
    return aggregate(grouped_activities, keys, **_SUMMARY_AGGREGATES, **extra_aggs)


def filter_to_work_groups(
    df: DataFrame, cases: DataFrame, scope: ExtractScope
) -> DataFrame:
    """Filter grouped activities or summaries to the scope's work groups, adding ``grupo_trabalho``."""
    scoped_cases = filter_cases_by_work_group(cases, scope.work_groups)
    return with_work_group(df, scoped_cases, how="inner", spread_by="ID")


def summarize_work_groups(
    grouped_activities: DataFrame,
    cases: DataFrame,
    scope: ExtractScope,
    keys: Sequence[str] = GROUP_KEY,
    **extra_aggs: str,
) -> DataFrame:
    """Summarize the activities in the scope's work groups, adding ``grupo_trabalho``.

    If the in-scope cases can be broadcast, other work groups are filtered out before aggregating.
    Otherwise the join runs afterwards, shuffling one row per group instead of one per activity.
    """
    scoped_cases = filter_cases_by_work_group(
        cases, scope.work_groups
    ).withColumnRenamed("pj", "id_processo")
    if can_broadcast(scoped_cases, CASE_ROW_BYTES):
        scoped_activities = grouped_activities.join(
            scoped_cases.hint("broadcast"), "id_processo"
        )
        return summarize(scoped_activities, [*keys, "grupo_trabalho"], **extra_aggs)
    return filter_to_work_groups(
        summarize(grouped_activities, keys, **extra_aggs), cases, scope
    )


def build_group_summaries(
    source: SourceTables, scope: ExtractScope, subevent_predicate: str = IS_SUBEVENT
) -> DataFrame:
    """Summarize every group in scope, including groups with no principal."""
    grouped_activities = assign_activity_groups(
        source.activities, scope, subevent_predicate
    )
    return summarize_work_groups(grouped_activities, source.cases, scope)


def filter_has_principal(summaries: DataFrame) -> DataFrame:
    """Keep summaries that have a principal. Groups with only sub-events produce no history row."""
    return summaries.filter("principal_id IS NOT NULL")


def with_summary_labels(summaries: DataFrame, source: SourceTables) -> DataFrame:
    """Add the labels ``principal_status``, ``subevent_status`` and ``justificativa``."""
    with_statuses = with_labels(
        summaries,
        source.statuses,
        spread_by="ID",
        principal_status="principal.id_tramitacao_situacao",
        subevent_status="last_subevent.id_tramitacao_situacao",
    )
    return with_labels(
        with_statuses,
        source.reasons,
        spread_by="ID",
        justificativa="last_reason.id_tramitacao_motivo",
    )


def get_history_expressions(columns: Sequence[str] = HISTORY_COLUMNS) -> list[str]:
    """Return SQL expressions that select the given history columns from a labelled summary."""
    return [f"{_HISTORY_EXPRESSIONS.get(name, name)} AS {name}" for name in columns]


def build_history_rows(
    summaries: DataFrame, source: SourceTables, *extra_columns: str
) -> DataFrame:
    """Build history rows from summaries that include a work group, keeping ``extra_columns``."""
    return with_summary_labels(filter_has_principal(summaries), source).selectExpr(
        *get_history_expressions(), *extra_columns
    )


def build_standalone_rows(principals: DataFrame, statuses: DataFrame) -> DataFrame:
    """Build history rows from standalone principals that include a work group, skipping aggregation."""
    column_exprs = {
        **dict.fromkeys(
            [*EARLIEST_TIMES, *LATEST_TIMES], "CAST(NULL AS TIMESTAMP_NTZ)"
        ),
        **_PRINCIPAL_TIMES,
        **PERSON_COLUMNS,
        "GrupoTrabalho": "grupo_trabalho",
        "QtdAgendas": "0L",
        "justificativa": "STRING(NULL)",
    }
    labelled_df = with_labels(
        principals, statuses, spread_by="ID", situacao="id_tramitacao_situacao"
    )
    return labelled_df.selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in HISTORY_COLUMNS)
    )


def with_group_key(history: DataFrame) -> DataFrame:
    """Add the missing ``GROUP_KEY`` columns to uncleaned history rows."""
    month_expr = f"{month_of('MenorLancamentoPrincipal')} AS posting_month"
    return history.selectExpr("*", f"NOT {IN_WORKFLOW} AS standalone", month_expr)


def extract_history(
    source: SourceTables, scope: ExtractScope, subevent_predicate: str = IS_SUBEVENT
) -> DataFrame:
    """Build the uncleaned history: one row per workflow and month, and one per standalone principal.

    Each row holds the group's first principal, the count and date bounds of its sub-events, and the
    latest people, status and reason. First and last are determined by activity id, not timestamp.
    ``subevent_predicate`` is the SQL condition that distinguishes sub-events from principals.
    """
    return build_history_rows(
        build_group_summaries(source, scope, subevent_predicate), source
    )
