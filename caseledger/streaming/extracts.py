"""Streaming jobs that merge downloaded extracts into the history as they arrive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from caseledger.operators.frames import union_by_name
from caseledger.operators.merge import descending, keep_first, semi_join, anti_join
from caseledger.plans.csv_import import NEWEST_FILE_FIRST, normalize_keys
from caseledger.schemas import HISTORY_COLUMNS, HISTORY_KEY
from caseledger.sources import csv_text, history_store
from caseledger.sources.snapshots import StagedSnapshot
from caseledger.sources.tables import read_table, stream_table
from caseledger.streaming.job import StreamJob
from caseledger.workspace import materialized, new_temp_path


def _deduplicate_by_latest_run(df: DataFrame) -> DataFrame:
    return keep_first(
        df, order=["source_run IS NULL", descending("source_run"), "line_no"]
    )


def _deduplicate_by_latest_file(keys: DataFrame) -> DataFrame:
    count_exprs = {"n_records": "sum(n_records)", "n_files": "sum(n_files)"}
    return keep_first(keys, order=NEWEST_FILE_FIRST, **count_exprs)


class ExtractMerge(StreamJob):
    """Upserts a stream of extract rows into a stored history.

    Rows keep their run id and line number, so a late-arriving run cannot overwrite a newer one.
    """

    history = history_store.HISTORY_TABLE

    def __init__(self, stored_history: DataFrame, folder: str, **options: int) -> None:
        super().__init__(stored_history.sparkSession, folder, **options)
        self.stored = stored_history

    def initial_tables(self) -> Mapping[str, DataFrame]:
        columns = (*HISTORY_COLUMNS, "BIGINT(NULL) AS source_run", "line_no")
        return {"history": keep_first(self.stored).selectExpr(*columns)}

    def absorb(self, batch: DataFrame, staged: StagedSnapshot) -> None:
        deduplicated = _deduplicate_by_latest_run(
            batch.withColumnRenamed("run_id", "source_run")
        )
        with materialized(deduplicated) as updates:

            def upsert(target: DataFrame) -> DataFrame:
                latest = _deduplicate_by_latest_run(
                    union_by_name([semi_join(target, updates), updates])
                )
                return union_by_name([anti_join(target, updates), latest])

            self.history.rewrite(staged, updates, upsert)

    def result(self) -> DataFrame:
        return self.table("history").drop("line_no")


class CsvIngest(StreamJob):
    """Ingests a stream of CSV files in the format returned by ``read_csv_texts``.

    Maintains three tables: ``records`` (all accepted records), ``rejected_files``, and ``keys``
    (the latest record for each history key, with counts of the records and files containing it).
    """

    folds = {"keys": _deduplicate_by_latest_file}

    def absorb(self, batch: DataFrame, staged: StagedSnapshot) -> None:
        with materialized(csv_text.validate_files(batch)) as validated:
            staged.set_aside("rejected_files", csv_text.rejected_files(validated))
            records = staged.append(
                "records", csv_text.read_records(validated).drop("extras")
            )
        normalized_records = normalize_keys(records).selectExpr(
            *HISTORY_KEY, *csv_text.LINEAGE_COLUMNS, "situacao", "texto"
        )
        # Each file belongs to exactly one batch, so per-batch distinct file counts can be summed.
        count_exprs = {
            "n_records": "count(*)",
            "n_files": "count(DISTINCT file_id, file_name)",
        }
        staged.append(
            "keys",
            keep_first(normalized_records, order=NEWEST_FILE_FIRST, **count_exprs),
        )

    def result(self) -> DataFrame:
        return self.table("keys")


def incremental_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally upsert extracts into the stored history. Later runs take precedence."""
    stored_history = read_table(spark, data_dir, "stored_history")
    job = ExtractMerge(stored_history, output or new_temp_path(spark, "extract-merge"))
    return job.catch_up(stream_table(spark, data_dir, "extract_rows"))


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each CSV download once as it arrives, keeping the latest state for each key."""
    job = CsvIngest(spark, output or new_temp_path(spark, "csv-ingest"))
    return job.catch_up(stream_table(spark, data_dir, "csv_files")).drop("file_name")
