"""Snapshot tables range-partitioned and sorted by id, so small updates affect only a few files.

The manifest lists each data file with its id range and row count. These files fully define the
table, so a read is a plain scan.
"""

import bisect
import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from caseledger.functions.sql import integer_array, count_at_most
from caseledger.operators.frames import aggregate
from caseledger.operators.lookups import can_broadcast
from caseledger.sources.snapshots import StagedSnapshot, Snapshot

# Smaller files make small updates cheaper at the cost of a larger manifest.
FILE_ROWS_SETTING = "spark.caseledger.fileRows"
DEFAULT_FILE_ROWS = 1_000_000
SAMPLED_ROWS_PER_FILE = 16

LOWEST_ID, HIGHEST_ID = -(1 << 63), (1 << 63) - 1


class FileRange(NamedTuple):
    """A data file with its min and max id. Null ids are treated as ``LOWEST_ID``."""

    low: int
    high: int
    n_rows: int
    path: str


@dataclass(frozen=True)
class RangePartitionedTable:
    """A named table sorted by the integer ``column``, with ``then_by`` as the tiebreaker."""

    name: str
    column: str
    then_by: tuple[str, ...] = ()

    def files(self, snapshot: Snapshot) -> list[FileRange]:
        """List the table's files in a snapshot, in ascending order of id range."""
        ranges = snapshot.tables.get(self.name, {}).get("ranges", {})
        return sorted(
            FileRange(*ranges[path], path) for path in snapshot.parts_of(self.name)
        )

    def count(self, snapshot: Snapshot) -> int:
        """Return the row count from the manifest, without scanning the table."""
        return sum(file.n_rows for file in self.files(snapshot))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort rows for writing. Small inputs are coalesced to avoid a shuffle."""
        sort_columns = (self.column, *self.then_by)
        partitioned_df = (
            df.coalesce(1)
            if can_broadcast(df)
            else df.repartitionByRange(*sort_columns)
        )
        return partitioned_df.sortWithinPartitions(*sort_columns)

    def append(self, staged: StagedSnapshot, df: DataFrame) -> DataFrame:
        """Append rows, creating the table if needed, and return the appended rows as stored."""
        return self.append_arranged(staged, self.arrange(df))

    def append_arranged(self, staged: StagedSnapshot, df: DataFrame) -> DataFrame:
        """Like ``append``, for rows already partitioned and sorted by ``arrange``."""
        return self._write(
            staged, df, staged.parts_of(self.name), _get_rows_per_file(df.sparkSession)
        )

    def near(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Read only the files whose range covers an id in ``keys_df``."""
        files = self.files(snapshot)
        match_counts = self._count_within(keys_df, [file[:2] for file in files])
        return snapshot.read_parts(
            self.name, [f.path for f in itertools.compress(files, match_counts)]
        )

    def rewrite(
        self,
        staged: StagedSnapshot,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the files that the ids in ``keys_df`` map to, applying ``transform`` to their rows.

        ``transform`` may delete any row and insert rows with ids from ``keys_df``. Unaffected files
        are shared with the previous snapshot. The table must have been appended to only once, so
        that its ranges do not overlap; the rewrite preserves this invariant.
        """
        files = self.files(staged)
        if not files:
            self.append(staged, transform(staged.read(self.name)))
            return
        # An id in the gap between two files is assigned to the lower one.
        lower_bounds = [LOWEST_ID, *(file.low for file in files[1:])]
        upper_bounds = [
            *(max(a.high, b.low - 1) for a, b in itertools.pairwise(files)),
            HIGHEST_ID,
        ]
        match_counts = self._count_within(
            keys_df, list(zip(lower_bounds, upper_bounds, strict=True))
        )
        affected_files = {
            file: file.n_rows + n
            for file, n in zip(files, match_counts, strict=True)
            if n
        }
        df = transform(
            staged.read_parts(self.name, [file.path for file in affected_files])
        )

        boundaries = [file.low for file in affected_files][1:]
        boundaries = sorted(
            {
                *boundaries,
                *self._further_cuts(df, boundaries, list(affected_files.values())),
            }
        )
        df = df.repartitionById(
            len(boundaries) + 1, expr(self._place_among(boundaries))
        )
        retained_paths = [file.path for file in files if file not in affected_files]
        self._write(
            staged, df.sortWithinPartitions(self.column, *self.then_by), retained_paths
        )

    @property
    def _id(self) -> str:
        return f"coalesce({self.column}, {LOWEST_ID}L)"

    def _place_among(self, boundaries: Sequence[int]) -> str:
        return count_at_most(integer_array(boundaries), self._id, len(boundaries))

    def _count_within(
        self, keys_df: DataFrame, ranges: list[tuple[int, int]]
    ) -> list[int]:
        """Count the keys in each inclusive range, collecting at most two counts per range."""
        if not ranges:
            return []
        boundaries = sorted(
            {bound for low, high in ranges for bound in (low, high + 1)} - {1 << 63}
        )
        counts = dict(
            aggregate(keys_df, [self._place_among(boundaries)], n="count(*)").collect()
        )
        prefix_sums = [
            0,
            *itertools.accumulate(counts.get(n, 0) for n in range(len(boundaries) + 1)),
        ]
        return [
            prefix_sums[bisect.bisect(boundaries, high) + 1]
            - prefix_sums[bisect.bisect(boundaries, low)]
            for low, high in ranges
        ]

    def _further_cuts(
        self, df: DataFrame, boundaries: list[int], estimated_sizes: list[int]
    ) -> list[int]:
        """Sample split points for the ranges that may exceed twice the target rows per file."""
        rows_per_file = _get_rows_per_file(df.sparkSession)
        is_oversized = [int(size > 2 * rows_per_file) for size in estimated_sizes]
        if not any(is_oversized):
            return []
        stride = min(SAMPLED_ROWS_PER_FILE, rows_per_file)
        oversized_df = df.filter(
            f"{integer_array(is_oversized)}[{self._place_among(boundaries)}] = 1"
        )
        sample = (
            oversized_df.selectExpr(self._id)
            .sample(stride / rows_per_file, seed=0)
            .toArrow()
        )
        return sorted(sample.column(0).to_pylist())[stride::stride]

    def _write(
        self,
        staged: StagedSnapshot,
        df: DataFrame,
        retained_paths: list[str],
        max_rows_per_file: int = 0,
    ) -> DataFrame:
        # The directory holds only this snapshot's new files, so it must not be named after the table.
        entry = staged.new_entry("new-files")
        df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(
            staged.path_of(entry)
        )
        file_stats_df = aggregate(
            df.sparkSession.read.schema(df.schema).parquet(staged.path_of(entry)),
            ["_metadata.file_name"],
            low=f"min({self._id})",
            high=f"max({self._id})",
            n_rows="count(*)",
        )
        added_files = {
            f"{staged.name}/{entry}/{name}": stats
            for name, *stats in sorted(file_stats_df.collect())
        }
        ranges = {
            path: staged.tables[self.name]["ranges"][path] for path in retained_paths
        } | added_files
        staged.register(self.name, df.schema, list(ranges), ranges=ranges)
        return staged.read_parts(self.name, list(added_files))


def _get_rows_per_file(spark: SparkSession) -> int:
    return int(spark.conf.get(FILE_ROWS_SETTING, str(DEFAULT_FILE_ROWS)))
