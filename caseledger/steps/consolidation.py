"""Union, deduplication and export steps."""

from pyspark.sql import DataFrame, SparkSession

from caseledger.operators.frames import union_by_name
from caseledger.operators.merge import keep_first
from caseledger.plans.export import publish_csv
from caseledger.sources.snapshots import SnapshotStore
from caseledger.sources.tables import read_table
from caseledger.workspace import new_temp_path


def union_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union extract rows and stored history by column name, giving all merge candidates."""
    return union_by_name(
        read_table(spark, data_dir, name) for name in ("extract_rows", "stored_history")
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored history, keeping the first row for each history key."""
    return keep_first(read_table(spark, data_dir, "stored_history"))


def csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the attachments, which cover every column type, as CSV and read them back."""
    store = SnapshotStore(spark, output or new_temp_path(spark, "attachments"))
    return publish_csv(read_table(spark, data_dir, "activity_attachments"), store)
