"""Reports on deadline compliance, deadline slippage and top reasons in the history."""

from pyspark.sql import DataFrame, SparkSession

from caseledger.functions.sql import literal
from caseledger.functions.times import days_between, plausible
from caseledger.operators.frames import aggregate
from caseledger.operators.history import deduplicate_history
from caseledger.sources.tables import read_table


def compliance_by_month(stored_history: DataFrame) -> DataFrame:
    """Count no-deadline, open, on-time and late rows per work group and month."""
    deduped_df = deduplicate_history(
        stored_history,
        "GrupoTrabalho",
        f"{plausible('FatalPrincipal')} AS due",
        f"{plausible('cumprido_em')} AS done",
    )
    return aggregate(
        deduped_df,
        ["GrupoTrabalho", "posting_month"],
        n_rows="count(*)",
        n_no_deadline="count_if(due IS NULL)",
        n_open="count_if(due IS NOT NULL AND done IS NULL)",
        n_on_time="count_if(done <= due)",
        n_late="count_if(done > due)",
        on_time_rate="avg(INT(done <= due))",
    )


def slippage_by_event(stored_history: DataFrame) -> DataFrame:
    """Compute the days that sub-event deadlines slip past the principal's, by work group and event."""
    slip_days = days_between(plausible("FatalPrincipal"), plausible("MaiorFatalSUB"))
    deduped_df = deduplicate_history(
        stored_history, "GrupoTrabalho", "evento", f"{slip_days} AS slip"
    )
    # An exact median is cheap here: it keeps one counter per distinct value, and day counts have
    # low cardinality.
    return aggregate(
        deduped_df.filter("slip IS NOT NULL"),
        ["GrupoTrabalho", "evento"],
        n_rows="count(*)",
        n_slipped="count_if(slip > 0)",
        median_slip_days="median(IF(slip > 0, slip, NULL))",
        max_slip_days="max(IF(slip > 0, slip, NULL))",
    )


def top_reasons_by_month(stored_history: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` reasons per work group and month, with their share of all its reasons."""
    reasons_df = deduplicate_history(
        stored_history, "GrupoTrabalho", "justificativa"
    ).filter("justificativa != ''")
    counts = aggregate(
        reasons_df,
        ["struct(GrupoTrabalho, posting_month) AS stratum", "justificativa"],
        n_rows="count(*)",
    )
    rank = (
        "row_number() OVER (PARTITION BY stratum ORDER BY n_rows DESC, justificativa)"
    )
    top_counts = counts.selectExpr("*", f"{rank} AS reason_rank").filter(
        f"reason_rank <= {literal(top_n)}"
    )
    return top_counts.join(
        aggregate(counts, ["stratum"], total="sum(n_rows)"), "stratum"
    ).selectExpr(
        "stratum.*",
        "reason_rank",
        "justificativa",
        "n_rows",
        "n_rows / total AS reason_share",
    )


def deadline_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per work group and month how many history rows were completed by their deadline."""
    return compliance_by_month(read_table(spark, data_dir, "stored_history"))


def deadline_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and by how much sub-event deadlines exceed the principal deadline."""
    return slippage_by_event(read_table(spark, data_dir, "stored_history"))


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three most frequent reasons per work group and month."""
    return top_reasons_by_month(read_table(spark, data_dir, "stored_history"))
