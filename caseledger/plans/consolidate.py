"""Merge downloaded extracts into the history and report merge metrics."""

from pyspark.sql import DataFrame, SparkSession

from caseledger.operators.frames import aggregate, repartition_for_write, union_by_name
from caseledger.operators.history import (
    HISTORY_STRUCT,
    POSTING_MONTH,
    filter_latest_run,
    filter_earliest_run,
)
from caseledger.operators.merge import keep_first, keep_first_grouped
from caseledger.operators.sanitize import clean
from caseledger.schemas import HISTORY_COLUMNS, HISTORY_KEY
from caseledger.sources.history_store import HistoryStore
from caseledger.sources.snapshots import SnapshotStore
from caseledger.sources.tables import read_table
from caseledger.workspace import new_temp_path


def compact(stored_history: DataFrame, store: SnapshotStore) -> DataFrame:
    """Publish the first row per key, with its ``n_copies`` count, partitioned by month."""
    deduplicated_df = keep_first(stored_history, n_copies="count(*)").selectExpr(
        "*", POSTING_MONTH
    )
    with store.publishing() as staged:
        return staged.write(
            "history",
            repartition_for_write(deduplicated_df, "posting_month"),
            "posting_month",
        )


def count_merges(stored_history: DataFrame, extracts: DataFrame) -> DataFrame:
    """Compute the row counts for merging each run in order, without performing the merges.

    Merges never delete keys, so the counts can be derived from the first run containing each key.
    """
    all_keys = union_by_name(
        [
            stored_history.selectExpr(*HISTORY_KEY),
            extracts.selectExpr(*HISTORY_KEY, "run_id"),
        ]
    )
    # A null run_id represents the stored history and sorts before every run.
    first_seen = aggregate(all_keys, HISTORY_KEY, run_id="min(struct(run_id)).run_id")
    run_counts = aggregate(
        union_by_name(
            [
                all_keys.selectExpr("run_id", "1 AS line"),
                first_seen.selectExpr("run_id", "1 AS key"),
            ]
        ),
        ["run_id"],
        rows_extracted="count(line)",
        keys_new="count(key)",
    )
    # An unpartitioned window is safe here because there is only one row per run.
    run_window = "OVER (ORDER BY run_id)"
    rows_before = (
        f"lag(IF(run_id IS NULL, rows_extracted, rows_kept), 1, 0) {run_window}"
    )
    return (
        run_counts.selectExpr("*", f"sum(keys_new) {run_window} AS rows_kept")
        .selectExpr("*", f"rows_extracted + {rows_before} AS rows_read")
        .filter("run_id IS NOT NULL")
        .selectExpr(
            "run_id",
            "rows_extracted",
            "rows_read",
            "rows_kept",
            "rows_read - rows_kept AS rows_removed",
            "keys_new",
        )
    )


def build_version_history(extracts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per version of a key, valid from ``from_run`` until ``to_run``."""
    # Deduplication leaves at most one row per key and run, so each window partition is small.
    run_window = f"OVER (PARTITION BY {', '.join(HISTORY_KEY)} ORDER BY run_id)"
    return (
        keep_first_grouped(extracts, HISTORY_KEY, ["run_id"])
        .selectExpr(
            "*",
            f"{HISTORY_STRUCT} <=> lag({HISTORY_STRUCT}) {run_window} AS is_unchanged",
        )
        .filter("NOT is_unchanged")
        .selectExpr(
            *HISTORY_COLUMNS,
            f"row_number() {run_window} AS version_no",
            "run_id AS from_run",
            f"lead(run_id) {run_window} AS to_run",
        )
    )


def merge_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest extract into the stored history and publish it. Incoming rows take precedence."""
    stored_history = read_table(spark, data_dir, "stored_history")
    store = HistoryStore(
        spark, output or new_temp_path(spark, "history"), inherited=stored_history
    )
    store.merge(
        filter_latest_run(read_table(spark, data_dir, "extract_rows")).drop("run_id")
    )
    return store.read()


def history_first_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the history from the earliest extract, cleaned and deduplicated by key."""
    store = HistoryStore(spark, output or new_temp_path(spark, "history"))
    store.merge(
        clean(
            filter_earliest_run(read_table(spark, data_dir, "extract_rows")).drop(
                "run_id"
            )
        )
    )
    return store.read()


def dedup_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the stored history by key and partition it by month for downstream reads."""
    store = SnapshotStore(spark, output or new_temp_path(spark, "history-by-month"))
    return compact(read_table(spark, data_dir, "stored_history"), store)


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-run metrics for successive merges: rows extracted, read, kept and removed."""
    return count_merges(
        read_table(spark, data_dir, "stored_history"),
        read_table(spark, data_dir, "extract_rows"),
    )


def history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each history row, including those a merge would overwrite."""
    return build_version_history(read_table(spark, data_dir, "extract_rows"))
