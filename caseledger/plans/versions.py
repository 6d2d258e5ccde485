"""Publish, diff, roll back and expire history snapshots."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from caseledger.functions.sql import literal, matching_condition_names
from caseledger.operators.frames import (
    aggregate,
    repartition_for_write,
    with_columns,
    union_by_name,
)
from caseledger.operators.history import HISTORY_STRUCT
from caseledger.schemas import HISTORY_COLUMNS, HISTORY_KEY
from caseledger.sources.history_store import HISTORY_TABLE, HistoryStore
from caseledger.sources.snapshots import Snapshot, SnapshotStore
from caseledger.sources.tables import read_table
from caseledger.workspace import new_temp_path, temporary_folder


def iter_runs(extracts: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each run's ID and rows, oldest first, with ``run_id`` renamed to ``source_run``.

    The extracts are staged once, partitioned by run. The rows are readable until iteration ends.
    """
    df = extracts.withColumnRenamed("run_id", "source_run")
    with temporary_folder(extracts.sparkSession, "runs") as staging_dir:
        repartition_for_write(df, "source_run").write.parquet(
            staging_dir, partitionBy="source_run"
        )
        staged_df = extracts.sparkSession.read.schema(df.schema).parquet(staging_dir)
        for (run_id,) in (
            staged_df.select("source_run").distinct().sort(1).toLocalIterator()
        ):
            yield run_id, staged_df.filter(f"source_run = {run_id}")


def publish_runs(
    stored_history: DataFrame, extracts: DataFrame, store: HistoryStore
) -> int:
    """Publish the stored history and then one snapshot per run. Returns the number of runs."""
    store.merge(with_columns(stored_history, source_run="BIGINT(NULL)"), run_id=None)
    n_runs = 0
    for run_id, run_df in iter_runs(extracts):
        store.merge(run_df, run_id=run_id)
        n_runs += 1
    return n_runs


def difference(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of the same store.

    Deletes contain the old row values. Files shared by both snapshots are skipped.
    """

    def read_unshared_files(
        snapshot: Snapshot, other: Snapshot, alias: str
    ) -> DataFrame:
        files = sorted(
            set(snapshot.parts_of(HISTORY_TABLE.name))
            - set(other.parts_of(HISTORY_TABLE.name))
        )
        return snapshot.read_parts(HISTORY_TABLE.name, files).selectExpr(
            *HISTORY_KEY, f"{HISTORY_STRUCT} {alias}"
        )

    row_versions = union_by_name(
        [
            read_unshared_files(before, after, "old"),
            read_unshared_files(after, before, "new"),
        ]
    )
    row_pairs = aggregate(row_versions, HISTORY_KEY, old="max(old)", new="max(new)")
    change_kind = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    changed_columns = matching_condition_names(
        {c: f"new.{c} IS DISTINCT FROM old.{c}" for c in HISTORY_COLUMNS}
    )
    return with_columns(
        row_pairs.filter("old IS DISTINCT FROM new"), shown="coalesce(new, old)"
    ).selectExpr(
        f"{change_kind} AS change_kind",
        f"IF(new != old, {changed_columns}, array()) AS changed_columns",
        "shown.*",
    )


def snapshot_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a snapshot per run, roll back the latest one and return the resulting history."""
    store = HistoryStore(spark, output or new_temp_path(spark, "history"))
    if _publish_all_runs(data_dir, store):
        store.snapshots.withdraw("the newest run was taken back")
    return store.read()


def snapshot_diff(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the diffs from the first snapshot to the latest, and from the latest to the previous."""
    output = output or new_temp_path(spark, "history-differences")
    store = HistoryStore(spark, f"{output}/history")
    _publish_all_runs(data_dir, store)
    latest, *older = store.snapshots.published()
    previous, first = (older[0], older[-1]) if older else (latest, latest)
    comparisons = {"catch_up": (first, latest), "rollback": (latest, previous)}
    with SnapshotStore(spark, f"{output}/differences").publishing() as draft:
        for name, (before, after) in comparisons.items():
            draft.facts[name] = {"before": before.name, "after": after.name}
            draft.write(name, difference(before, after))
    return union_by_name(
        draft.read(c).selectExpr(f"'{c}' AS comparison", "*") for c in comparisons
    )


def expire_snapshots(
    spark: SparkSession, data_dir: str, keep: int = 3, output: str | None = None
) -> DataFrame:
    """Publish a snapshot per run, expire old snapshots and return the rows of those retained."""
    store = HistoryStore(spark, output or new_temp_path(spark, "history"))
    _publish_all_runs(data_dir, store)
    store.snapshots.expire(keep)
    current = store.snapshots.pointed_at()

    def read_with_metadata(snapshot: Snapshot) -> DataFrame:
        run_id = snapshot.facts.get("run_id")
        return store.as_of(snapshot).selectExpr(
            f"BIGINT({'NULL' if run_id is None else literal(run_id)}) AS snapshot_run",
            f"{snapshot == current} AS is_current",
            *HISTORY_COLUMNS,
        )

    return union_by_name(map(read_with_metadata, store.snapshots.published()))


def _publish_all_runs(data_dir: str, store: HistoryStore) -> int:
    spark = store.snapshots.spark
    stored_history = read_table(spark, data_dir, "stored_history")
    return publish_runs(
        stored_history, read_table(spark, data_dir, "extract_rows"), store
    )
