"""A copy of the activity log partitioned by posting month, so range reads can prune partitions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseledger.functions.sql import literal
from caseledger.functions.times import in_range, month_of
from caseledger.operators.frames import repartition_for_write
from caseledger.sources.snapshots import SnapshotStore

_TABLE_NAME = "activities"


class MonthPartitionedStore:
    """Stores the activity log partitioned by ``posting_month``, with a separate null partition."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._snapshots = SnapshotStore(spark, base_dir)

    def land(self, activities_df: DataFrame) -> None:
        """Overwrite the stored log with a full copy, so repeated loads are idempotent."""
        with_month_df = activities_df.selectExpr(
            "*", f"{month_of('data_hora_lan')} AS posting_month"
        )
        with self._snapshots.publishing() as staged:
            staged.write(
                _TABLE_NAME,
                repartition_for_write(with_month_df, "posting_month"),
                "posting_month",
            )

    def read(self) -> DataFrame:
        """Read all stored activities."""
        return self._snapshots.read(_TABLE_NAME)

    def read_range(self, start: date, end: date) -> DataFrame:
        """Read the activities posted in ``[start, end)``, pruning other months' partitions."""
        return self.read().filter(
            f"posting_month >= {literal(start.replace(day=1))} AND posting_month < {literal(end)}"
            f" AND {in_range('data_hora_lan', start, end)}"
        )
