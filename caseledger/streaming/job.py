"""Base class for streaming jobs that publish one snapshot per micro-batch, exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caseledger.session import setting
from caseledger.sources.ranged_table import RangePartitionedTable
from caseledger.sources.snapshots import StagedSnapshot, Snapshot, SnapshotStore

Reducer = Callable[[DataFrame], DataFrame]

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one shared directory.

    If the job has a ``history`` table, each batch rewrites the affected files, so every snapshot
    references the full history. All other tables are appended to, one part per batch. A table's
    reducer in ``folds`` merges any number of parts into one and is also applied on read. Tables
    that later batches query are listed in ``indexed``, so lookups can prune files by id range.

    Compaction is tiered: every ``fan_in`` parts of one tier are merged into one part of the next.
    Both the part count and the number of rewrites per row therefore grow only logarithmically.
    If ``keep_snapshots`` is set, older snapshots are expired after each batch.
    """

    history: RangePartitionedTable | None = None
    indexed: Sequence[RangePartitionedTable] = ()
    folds: Mapping[str, Reducer] = {}
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        fan_in: int = 16,
        keep_snapshots: int | None = None,
    ) -> None:
        if fan_in < 2:
            raise ValueError("compacting takes at least two parts")
        self.store = SnapshotStore(spark, f"{base_dir}/tables")
        self.checkpoint = f"{base_dir}/checkpoint"
        self.fan_in = fan_in
        self.keep_snapshots = keep_snapshots

    def identity(self) -> str:
        """Identify the job and the parameters that affect its tables. Must not change on restart."""
        return type(self).__name__

    def initial_tables(self) -> Mapping[str, DataFrame]:
        """Return the tables to publish before the first batch. They must already be reduced."""
        return {}

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query."""
        return stream

    @abstractmethod
    def absorb(self, batch_df: DataFrame, staged: StagedSnapshot) -> None:
        """Apply a micro-batch to the staged snapshot. Appended rows must already be reduced."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last published batch. Safe to read while the stream runs."""

    def table(self, name: str, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a table from ``snapshot`` (default: the current one), merging its parts if needed."""
        snapshot = snapshot or self.store.require_current()
        df = snapshot.read(name)
        needs_merge = name in self.folds and len(snapshot.parts_of(name)) > 1
        return self.folds[name](df) if needs_merge else df

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        self._initialize()
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._publish_batch)
        )
        # No watermark expires the state, so default to RocksDB to keep it off the heap.
        provider = stream.sparkSession.conf.get(
            STATE_STORE_SETTING, ROCKSDB_STATE_STORE
        )
        with setting(stream.sparkSession, STATE_STORE_SETTING, provider):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _initialize(self) -> None:
        current = self.store.current()
        if current is None:
            if tables := self.initial_tables():
                with self.store.publishing() as staged:
                    staged.facts["job"] = self.identity()
                    for name, df in tables.items():
                        self._append(staged, name, df)
                    self._count_history(staged)
        elif current.facts.get("job") != self.identity():
            raise ValueError(
                f"{self.store.folder} belongs to {current.facts.get('job')}"
            )
        elif "batch_id" in current.facts and not self.store.files.exists(
            self.checkpoint
        ):
            # Batch ids would restart at 0, so new batches would be skipped as replays.
            raise FileNotFoundError(
                f"cannot resume without the checkpoint {self.checkpoint}"
            )

    def _publish_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        current = self.store.current()
        if current and current.facts.get("batch_id", -1) >= batch_id:
            # Replay of an already published batch. Evaluate it anyway to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
            self.store.update_pointer()
            return
        # Spark disables AQE for stateful streams. The stateful operators are already planned at
        # this point, so re-enable it to let the downstream joins split skewed partitions.
        with (
            setting(batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"),
            self.store.publishing(keep_tables=True) as staged,
        ):
            staged.facts.update(job=self.identity(), batch_id=batch_id)
            self.absorb(batch_df, staged)
            self._compact(staged, n_batches=batch_id + 1)
            self._count_history(staged)
        if self.keep_snapshots is not None:
            self.store.expire(self.keep_snapshots)

    def _append(self, staged: StagedSnapshot, name: str, df: DataFrame) -> None:
        range_tables = {
            table.name: table for table in (self.history, *self.indexed) if table
        }
        if name in range_tables:
            range_tables[name].append(staged, df)
        else:
            staged.append(name, df)

    def _count_history(self, staged: StagedSnapshot) -> None:
        if self.history:
            staged.facts["rows_kept"] = self.history.count(staged)

    def _compact(self, staged: StagedSnapshot, n_batches: int) -> None:
        batch_span = 1
        while n_batches % (batch_span * self.fan_in) == 0:
            batch_span *= self.fan_in
        if batch_span > 1:
            for name in staged.tables.keys() - {self.history and self.history.name}:
                df = staged.take_back(name, batch_span)
                self._append(
                    staged, name, self.folds[name](df) if name in self.folds else df
                )
