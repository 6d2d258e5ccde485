"""Working directories on storage shared by the driver and executors."""

import io
import re
import tempfile
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from caseledger.filesystem import FileSystem, ManagedFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_contexts_with_library = weakref.WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary one if unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="caseledger-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return _create_owned_folder(spark, purpose).path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Like ``new_temp_path``, but delete the directory when the block exits, even on error."""
    folder = _create_owned_folder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back. The files last until application exit.

    Unlike a cache, the copy survives executor loss, truncates the lineage and has a known size.
    """
    folder = _create_owned_folder(rows.sparkSession, "intermediate")
    materialized_df = _write_and_read_back(rows, folder.path)
    folder.remove_at_exit()
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on block exit so long-running streams don't leak files."""
    with temporary_folder(rows.sparkSession, "intermediate") as path:
        yield _write_and_read_back(rows, path)


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to executors, unless it was loaded from an archive Spark distributed."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = _create_owned_folder(spark, "library")
    path = f"{folder.path}/{folder.name}.zip"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    folder.remove_at_exit()
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


def _create_owned_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    parent = f"{get_checkpoint_dir(spark)}/caseledger"
    return ManagedFolder(FileSystem(spark, parent), parent, purpose)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
