"""Readers that load Parquet tables from a data folder using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from caseledger import schemas
from caseledger.schemas import SourceTables

SCHEMAS = {
    "tramitacao": schemas.ACTIVITIES,
    "cad_processo": schemas.CASES,
    "tramitacao_situacao": schemas.STATUSES,
    "tramitacao_motivo": schemas.REASONS,
    "stored_history": schemas.STORED_HISTORY,
    "extract_rows": schemas.EXTRACT_ROWS,
    "csv_files": schemas.CSV_FILES,
    "refresh_runs": schemas.REFRESH_RUNS,
    "activity_changes": schemas.CHANGES,
    "activity_attachments": schemas.ATTACHMENTS,
    "court_holidays": schemas.HOLIDAYS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_source(spark: SparkSession, data_dir: str) -> SourceTables:
    """Read the case system's source tables from their Parquet copies."""
    return SourceTables(
        activities=read_table(spark, data_dir, "tramitacao"),
        cases=read_table(spark, data_dir, "cad_processo"),
        statuses=read_table(spark, data_dir, "tramitacao_situacao"),
        reasons=read_table(spark, data_dir, "tramitacao_motivo"),
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream that processes each file once, as it arrives."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source rejects a single-file path, but accepts a glob matching only it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
