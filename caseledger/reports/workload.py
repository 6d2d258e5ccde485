"""Workload distribution reports per assignee."""

from pyspark.sql import DataFrame, SparkSession

from caseledger.functions.times import is_plausible, plausible
from caseledger.operators.frames import aggregate
from caseledger.operators.history import deduplicate_history
from caseledger.operators.lookups import lookup
from caseledger.operators.sequences import scan, sum_before
from caseledger.sources.tables import read_table
from caseledger.workspace import materialize


def rank_monthly_workloads(history_df: DataFrame) -> DataFrame:
    """Return each assignee's row count, share and rank per work group and month."""
    deduplicated_df = deduplicate_history(
        history_df, "GrupoTrabalho", "IdPessoaAtribuida", "QtdAgendas", "CumpridoPor"
    )
    workloads_df = materialize(
        aggregate(
            deduplicated_df.filter("IdPessoaAtribuida IS NOT NULL"),
            ["struct(GrupoTrabalho, posting_month) AS stratum", "IdPessoaAtribuida"],
            n_rows="count(*)",
            n_subevents="coalesce(sum(QtdAgendas), 0)",
            n_done_by_self="count_if(CumpridoPor = IdPessoaAtribuida)",
        )
    )
    # Ties share a rank, so rank only the distinct workloads: fewer than sqrt(2n) for n rows.
    cumulative_assignees = (
        "sum(n_people) OVER (PARTITION BY stratum ORDER BY n_rows DESC)"
    )
    ranks_df = aggregate(
        workloads_df, ["stratum", "n_rows"], n_people="count(*)"
    ).selectExpr(
        "stratum",
        "n_rows",
        "n_rows / sum(n_rows * n_people) OVER (PARTITION BY stratum) AS load_share",
        f"INT({cumulative_assignees} - n_people + 1) AS load_rank",
    )
    return lookup(
        workloads_df, ranks_df, ["stratum", "n_rows"], spread_by="IdPessoaAtribuida"
    ).selectExpr(
        "stratum.*", *workloads_df.drop("stratum").columns, "load_share", "load_rank"
    )


def compute_peak_workloads(activities_df: DataFrame) -> DataFrame:
    """Return each assignee's peak number of concurrent activities and when it first occurred."""
    intervals_df = (
        activities_df.filter(
            f"id_pessoa_atribuida IS NOT NULL AND {is_plausible('data_hora_lan')}"
        )
        .selectExpr("*", f"{plausible('cumprido_em')} AS done")
        .filter("done IS NULL OR done > data_hora_lan")
    )
    events_df = intervals_df.selectExpr(
        "id_pessoa_atribuida",
        "id_tramitacao",
        "stack(2, data_hora_lan, 1, done, -1) AS (instant, change)",
    ).filter("instant IS NOT NULL")
    # End events sort before start events at the same timestamp to avoid overcounting.
    running_counts_df = scan(
        events_df,
        ["id_pessoa_atribuida"],
        ["instant", "change", "id_tramitacao"],
        {"open_before": sum_before("change")},
    )
    return aggregate(
        running_counts_df.filter("change = 1"),
        ["id_pessoa_atribuida"],
        n_activities="count(*)",
        peak_open="max(open_before) + 1",
        peak_at="min(struct(-open_before, instant)).instant",
    )


def assignee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank assignees by their share of each work group's monthly load."""
    return rank_monthly_workloads(read_table(spark, data_dir, "stored_history"))


def assignee_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each assignee's peak number of concurrently open activities and when it occurred."""
    return compute_peak_workloads(read_table(spark, data_dir, "tramitacao"))
