"""Export the history and other tables for CSV and spreadsheet consumers."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from caseledger import defaults
from caseledger.operators.frames import aggregate, repartition_for_write
from caseledger.operators.merge import keep_first
from caseledger.operators.rollup import extract_history
from caseledger.operators.sanitize import clean, sanitize
from caseledger.schemas import HISTORY_COLUMNS
from caseledger.scope import ExtractScope
from caseledger.sources.csv_files import STANDARD_CSV, CsvFormat, read_csv, write_csv
from caseledger.sources.snapshots import SnapshotStore
from caseledger.sources.tables import read_source, read_table
from caseledger.workspace import new_temp_path


def publish_csv(
    df: DataFrame, store: SnapshotStore, csv_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Publish ``df`` as cleaned CSV, record ``rows_written`` in the snapshot metadata and read the CSV back."""
    observation = Observation()
    observed_df = clean(df).observe(observation, expr("count(*) AS rows_written"))
    with store.publishing() as staged:
        write_csv(observed_df, staged.path_of("csv"), csv_format)
        staged.facts.update(observation.get)
    return read_csv(store.spark, staged.path_of("csv"), df.columns, csv_format)


def publish_by_group(
    history: DataFrame, store: SnapshotStore, csv_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Publish cleaned CSV partitioned as ``csv/work_group=<code>``, and return the export's ``manifest``.

    The manifest is computed from the written files, so it reflects what consumers will read.
    """
    export_df = clean(history).selectExpr(
        *HISTORY_COLUMNS,
        "coalesce(CAST(GrupoTrabalho AS STRING), 'none') AS work_group"
    )
    with store.publishing() as staged:
        csv_dir = staged.path_of("csv")
        write_csv(
            repartition_for_write(export_df, "work_group"),
            csv_dir,
            csv_format,
            "work_group",
        )
        manifest = aggregate(
            read_csv(store.spark, csv_dir, HISTORY_COLUMNS, csv_format),
            ["CAST(GrupoTrabalho AS INT) AS GrupoTrabalho"],
            n_rows="count(*)",
            n_multiline=r"count_if(contains(texto, '\n'))",
            text_chars="coalesce(sum(length(texto)), 0)",
            first_posted="min(CAST(MenorLancamentoPrincipal AS TIMESTAMP_NTZ))",
            last_posted="max(CAST(MenorLancamentoPrincipal AS TIMESTAMP_NTZ))",
        )
        return staged.write("manifest", manifest)


def extract_to_csv(
    spark: SparkSession,
    data_dir: str,
    scope: ExtractScope = defaults.SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Build the monthly history, publish it as cleaned CSV and read it back."""
    store = SnapshotStore(spark, output or new_temp_path(spark, "extract"))
    return publish_csv(extract_history(read_source(spark, data_dir), scope), store)


def export_history_by_group(
    spark: SparkSession,
    data_dir: str,
    csv_format: CsvFormat = STANDARD_CSV,
    output: str | None = None,
) -> DataFrame:
    """Export the deduplicated history as CSV partitioned by work group, and return the manifest."""
    store = SnapshotStore(spark, output or new_temp_path(spark, "group-export"))
    history = keep_first(read_table(spark, data_dir, "stored_history"))
    return publish_by_group(history, store, csv_format)


def sanitize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize the activity log's string, date and timestamp columns for spreadsheet export."""
    return sanitize(read_table(spark, data_dir, "tramitacao"))


def sanitize_rich_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the attachments' timezone-aware timestamps, dates, arrays, structs and binary as strings."""
    return sanitize(read_table(spark, data_dir, "activity_attachments"))
