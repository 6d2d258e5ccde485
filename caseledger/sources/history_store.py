"""Snapshot storage for the published history table."""

from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession

from caseledger.functions.sql import quoted
from caseledger.operators.frames import create_empty_df, union_by_name
from caseledger.operators.merge import (
    MergeCounts,
    upsert_with_counts,
    observe_merge_counts,
    anti_join,
)
from caseledger.schemas import HISTORY, HISTORY_COLUMNS, HISTORY_KEY
from caseledger.sources.csv_files import CsvFormat, write_csv
from caseledger.sources.extra_columns import header_of
from caseledger.sources.ranged_table import RangePartitionedTable
from caseledger.sources.snapshots import StagedSnapshot, Snapshot, SnapshotStore
from caseledger.workspace import materialized

# Not partitioned by month, because a key can move between months.
HISTORY_TABLE = RangePartitionedTable("history", "id_tramitacao")
CSV_FOLDER = "csv"


class CorruptHistoryError(RuntimeError):
    """Raised when a published snapshot is missing data files."""


class HistoryStore:
    """Stores the history in one directory as typed snapshots that share unchanged files.

    ``inherited`` is a legacy history stored elsewhere, returned to readers until the first snapshot
    is published. If a ``delivery`` format is given, each snapshot also includes a full CSV export.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        inherited: DataFrame | None = None,
        delivery: CsvFormat | None = None,
    ) -> None:
        self.snapshots = SnapshotStore(spark, base_dir)
        self.inherited = inherited
        self.delivery = delivery

    def read(self) -> DataFrame:
        """Read the current history. A missing history is empty; a corrupt one raises an error."""
        return self.as_of(self.snapshots.current())

    def as_of(self, snapshot: Snapshot | None) -> DataFrame:
        """Read the history at ``snapshot`` as a plain scan, or the initial history if None."""
        if snapshot is None:
            is_empty = self.inherited is None
            return (
                create_empty_df(self.snapshots.spark, HISTORY)
                if is_empty
                else self.inherited
            )
        try:
            return snapshot.read(HISTORY_TABLE.name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise CorruptHistoryError(f"{snapshot.name} has lost files") from error

    def replace(self, history: DataFrame) -> None:
        """Overwrite the history with the given rows as is, including any duplicate keys."""
        with self.snapshots.publishing() as staged:
            HISTORY_TABLE.append(staged, _reorder_columns(history))
            self._finish(staged)

    def merge(self, updates_df: DataFrame, **metadata: object) -> MergeCounts:
        """Upsert ``updates_df`` and publish the result. A failure leaves the history unchanged."""
        with self.snapshots.publishing() as staged:
            staged.facts.update(metadata)
            return self.write_merge(staged, updates_df)

    def write_merge(
        self,
        staged: StagedSnapshot,
        updates_df: DataFrame,
        discard: str | None = None,
        old_wins: bool = False,
    ) -> MergeCounts:
        """Merge into a staged snapshot, first deleting the existing rows that match ``discard``.

        With ``old_wins``, only new keys are inserted. Row counts are recorded in ``staged.facts``.
        """
        existing_df = self.as_of(staged.parent)
        if discard:
            staged.facts["rows_discarded"] = existing_df.filter(discard).count()
        if staged.parent and "key" in staged.parent.tables[HISTORY_TABLE.name]:
            counts = self._merge_into_ranges(staged, updates_df, discard, old_wins)
        else:
            merged_df = upsert_with_counts(
                updates_df, _drop_matching_rows(existing_df, discard), old_wins
            )
            counts = self._merge_everything(staged, merged_df)
        staged.tables[HISTORY_TABLE.name]["key"] = list(HISTORY_KEY)
        staged.facts.update(asdict(counts))
        self._finish(staged)
        return counts

    @staticmethod
    def _merge_everything(staged: StagedSnapshot, merged_df: DataFrame) -> MergeCounts:
        """Write the initial merge in full, since the existing rows may have duplicate keys."""
        observation = Observation()
        HISTORY_TABLE.append_arranged(
            staged,
            observe_merge_counts(
                HISTORY_TABLE.arrange(_reorder_columns(merged_df)), observation
            ),
        )
        return MergeCounts(**observation.get)

    @staticmethod
    def _merge_into_ranges(
        staged: StagedSnapshot,
        updates_df: DataFrame,
        discard: str | None,
        old_wins: bool,
    ) -> MergeCounts:
        """Merge incrementally, rewriting only the files affected by upserted or deleted keys."""
        staged.tables[HISTORY_TABLE.name] = staged.parent.tables[HISTORY_TABLE.name]
        n_existing = HISTORY_TABLE.count(staged) - staged.facts.get("rows_discarded", 0)
        observation = Observation()
        with materialized(
            observe_merge_counts(
                upsert_with_counts(updates_df, updates_df.limit(0)), observation
            )
        ) as source_df:

            def apply_merge(target_df: DataFrame) -> DataFrame:
                target_df = _drop_matching_rows(target_df, discard)
                if old_wins:
                    return _reorder_columns(
                        union_by_name([target_df, anti_join(source_df, target_df)])
                    )
                return _reorder_columns(
                    union_by_name([anti_join(target_df, source_df), source_df])
                )

            affected_df = (
                union_by_name(
                    [source_df, staged.read(HISTORY_TABLE.name).filter(discard)]
                )
                if discard
                else source_df
            )
            HISTORY_TABLE.rewrite(staged, affected_df, apply_merge)
        n_updates = observation.get["rows_extracted"]
        n_output = HISTORY_TABLE.count(staged)
        return MergeCounts(
            n_updates,
            n_updates + n_existing,
            n_output,
            n_updates + n_existing - n_output,
        )

    def _finish(self, staged: StagedSnapshot) -> None:
        staged.facts["rows_kept"] = HISTORY_TABLE.count(staged)
        if self.delivery:
            history = staged.read(HISTORY_TABLE.name)
            header = [header_of(name) for name in history.columns]
            write_csv(history, staged.path_of(CSV_FOLDER), self.delivery, header=header)
            staged.facts["csv"] = f"{staged.name}/{CSV_FOLDER}"


def _drop_matching_rows(df: DataFrame, discard: str | None) -> DataFrame:
    return df.filter(f"({discard}) IS NOT TRUE") if discard else df


def _reorder_columns(history: DataFrame) -> DataFrame:
    """Put the history columns first, in schema order, followed by any extra columns."""
    base_columns = [name for name in HISTORY_COLUMNS if name in history.columns]
    columns = base_columns + [
        name for name in history.columns if name not in base_columns
    ]
    return (
        history
        if columns == history.columns
        else history.selectExpr(*map(quoted, columns))
    )
