"""Pre-merge checks on downloaded extracts."""

from pyspark.sql import DataFrame, SparkSession

from caseledger.functions.sql import matching_condition_names
from caseledger.operators.frames import aggregate, union_by_name
from caseledger.operators.history import (
    HISTORY_STRUCT,
    POSTING_MONTH,
    filter_latest_run,
)
from caseledger.schemas import HISTORY_COLUMNS, HISTORY_KEY
from caseledger.sources.tables import read_table

# Flag a month whose key count falls below this percentage of the previous run's count.
SUSPECT_PERCENT = 80


def preview_merge(incoming_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the merge's ``change_kind`` and changed columns for each key in either input."""
    row_struct = f"struct(line_no, {HISTORY_STRUCT} AS content)"
    combined_df = union_by_name(
        [
            incoming_df.selectExpr(*HISTORY_KEY, f"{row_struct} AS fresh_line"),
            history_df.selectExpr(*HISTORY_KEY, f"{row_struct} AS stored_line"),
        ]
    )
    paired_df = aggregate(
        combined_df,
        HISTORY_KEY,
        new="min(fresh_line).content",
        old="min(stored_line).content",
    )
    changed_columns = matching_condition_names(
        {c: f"new.{c} IS DISTINCT FROM old.{c}" for c in HISTORY_COLUMNS}
    )
    return paired_df.selectExpr(
        *HISTORY_KEY,
        """CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'kept'
                WHEN new = old THEN 'unchanged' ELSE 'update' END AS change_kind""",
        f"IF(new != old, {changed_columns}, array()) AS changed_columns",
    )


def find_duplicate_keys(extracts_df: DataFrame) -> DataFrame:
    """Return keys duplicated within a run, marked ``outdated`` if first and last rows differ."""
    versions_df = aggregate(
        extracts_df,
        ["run_id", *HISTORY_COLUMNS],
        n_rows="count(*)",
        first_line="min(line_no)",
        last_line="max(line_no)",
    )
    return aggregate(
        versions_df,
        ["run_id", *HISTORY_KEY],
        n_rows="sum(n_rows)",
        n_versions="count(*)",
        kept_line_no="min(first_line)",
        last_line_no="max(last_line)",
        outdated="min_by(last_line, first_line) != max(last_line)",
    ).filter("n_rows > 1")


def compare_monthly_keys(extracts_df: DataFrame) -> DataFrame:
    """Compare each run's keys per month with the latest prior run that contained the month."""
    keys_df = extracts_df.selectExpr("run_id", POSTING_MONTH, *HISTORY_KEY).distinct()
    # In both windows, each partition has at most one row per run.
    key_window = (
        f"OVER (PARTITION BY {', '.join(HISTORY_KEY)}, posting_month ORDER BY run_id)"
    )
    month_window = "OVER (PARTITION BY posting_month ORDER BY run_id)"
    last_seen_counts_df = aggregate(
        keys_df.selectExpr("*", f"lag(run_id) {key_window} AS last_seen"),
        ["run_id", "posting_month", "last_seen"],
        n="count(*)",
    )
    monthly_counts_df = aggregate(
        last_seen_counts_df,
        ["run_id", "posting_month"],
        n_keys="sum(n)",
        last_seen="max(last_seen)",
        n_seen_then="max_by(n, last_seen)",
    )
    n_previous = f"lag(n_keys) {month_window}"
    n_shared = f"IF(last_seen = lag(run_id) {month_window}, n_seen_then, 0)"
    return monthly_counts_df.selectExpr(
        "run_id",
        "posting_month",
        "n_keys",
        f"{n_previous} AS previous_keys",
        f"{n_previous} - {n_shared} AS n_lost",
        f"coalesce(100 * n_keys < {SUSPECT_PERCENT} * {n_previous}, false) AS suspect",
    )


def history_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which keys the latest extract would insert, update or leave unchanged."""
    incoming_df = filter_latest_run(read_table(spark, data_dir, "extract_rows"))
    return preview_merge(incoming_df, read_table(spark, data_dir, "stored_history"))


def replay_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys duplicated by a retry and flag those where a merge would keep an outdated row."""
    return find_duplicate_keys(read_table(spark, data_dir, "extract_rows"))


def truncated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months that a run only partially downloaded."""
    return compare_monthly_keys(read_table(spark, data_dir, "extract_rows"))
