"""Import history that was stored or downloaded as CSV."""

from pyspark.sql import DataFrame, Observation, SparkSession

from caseledger.functions.parsing import parse_strict, strip_float_suffix
from caseledger.functions.sql import (
    evaluate_once,
    literal,
    literals,
    matching_condition_names,
)
from caseledger.functions.text import is_null_token
from caseledger.operators.frames import with_columns
from caseledger.operators.merge import descending, keep_first, observe_merge_counts
from caseledger.operators.sanitize import replace_null_tokens
from caseledger.schemas import (
    HISTORY,
    HISTORY_COLUMNS,
    HISTORY_KEY,
    HISTORY_TEXT_COLUMNS,
)
from caseledger.sources import csv_text
from caseledger.sources.csv_files import STANDARD_CSV, CsvFormat, read_csv, write_csv
from caseledger.sources.extra_columns import resolve_column_names
from caseledger.sources.large_csv import RejectedFileError, split_records
from caseledger.sources.snapshots import StagedSnapshot, SnapshotStore
from caseledger.sources.tables import read_table
from caseledger.workspace import materialize, new_temp_path

# Ties on file id are broken by name: the file that sorts first is treated as the newest.
NEWEST_FILE_FIRST = (descending("file_id"), "file_name", "record_no")

RECORD_COLUMNS = ("file_id", "record_no", *HISTORY_COLUMNS)
REMARKS = "observacao"


def normalize_keys(records: DataFrame) -> DataFrame:
    """Normalize string key columns so that ``123.0`` and ``123`` are treated as the same key."""
    return with_columns(
        records, **{key: strip_float_suffix(key) for key in HISTORY_KEY}
    )


def select_history_with_remarks(history: DataFrame) -> DataFrame:
    """Select the history columns and ``REMARKS`` from CSV data, filling missing columns with null."""
    # Rename columns by position to avoid ambiguity between names that differ only in case.
    aliases = {name: f"_{index}" for index, name in enumerate(history.columns)}
    return history.toDF(*aliases.values()).selectExpr(
        *(
            f"STRING({aliases.get(name, 'NULL')}) AS {name}"
            for name in (*HISTORY_COLUMNS, REMARKS)
        )
    )


def parse_downloads(
    files: DataFrame, staged: StagedSnapshot, csv_format: CsvFormat = STANDARD_CSV
) -> tuple[DataFrame, list[str]]:
    """Return raw records and extra headers from valid files. Invalid files go to ``rejected_files``."""
    validated_files = materialize(csv_text.validate_files(files, csv_format.separator))
    validated_files, extra_headers = csv_text.resolve_extra_columns(validated_files)
    staged.set_aside("rejected_files", csv_text.rejected_files(validated_files))
    return (
        csv_text.read_records(validated_files, extra_headers, csv_format.null_text),
        extra_headers,
    )


def read_file_records(
    spark: SparkSession, path: str, csv_format: CsvFormat = STANDARD_CSV
) -> tuple[DataFrame, list[str]]:
    """Return raw records and extra headers from a single file of any size, rejecting it if malformed."""
    header, records = split_records(spark, path, csv_format)
    if not set(HISTORY_KEY) <= set(header):
        raise RejectedFileError(
            path, "missing_key", f"it needs the columns {HISTORY_KEY}"
        )
    extra_headers = [
        name for name in dict.fromkeys(header) if name not in HISTORY_COLUMNS
    ]
    field_indices = (
        header.index(name) if name in header else -1
        for name in (*HISTORY_COLUMNS, *extra_headers)
    )
    lineage_exprs = {"file_id": "0L", "file_name": literal(path)}
    annotated_df = with_columns(
        records, **lineage_exprs, places=f"array({literals(field_indices)})"
    )
    return (
        csv_text.map_fields_to_columns(annotated_df, csv_format.null_text),
        extra_headers,
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Parse the history columns into the ``typed`` struct and list failures in ``bad_columns``.

    A missing activity id also counts as a failure.
    """
    parsed_fields = ", ".join(
        f"{parse_strict(c.name, c.dataType)} AS {c.name}" for c in HISTORY
    )
    invalid_conditions = {
        name: f"{name} IS NOT NULL AND typed.{name} IS NULL" for name in HISTORY_COLUMNS
    }
    invalid_conditions["id_tramitacao"] = "typed.id_tramitacao IS NULL"
    return records.selectExpr(
        "*", f"{evaluate_once(f'struct({parsed_fields})')} AS typed"
    ).selectExpr("*", f"{matching_condition_names(invalid_conditions)} AS bad_columns")


def quarantine_invalid_records(
    records: DataFrame, extra_columns: list[str], staged: StagedSnapshot
) -> DataFrame:
    """Return valid records with typed columns, and write invalid records to ``quarantine``.

    Invalid records are preserved in full as raw text, so no value silently becomes null.
    """
    validated_df = validate_records(records)
    quarantined_df = validated_df.where("size(bad_columns) > 0").drop("typed")
    staged.set_aside(
        "quarantine", csv_text.expand_extra_columns(quarantined_df, extra_columns)
    )
    valid_df = validated_df.where("size(bad_columns) = 0")
    return valid_df.selectExpr(*csv_text.LINEAGE_COLUMNS, "typed.*", "extras")


def scan_files(files: DataFrame, store: SnapshotStore) -> DataFrame:
    """Return raw records from valid files, and publish invalid files as ``rejected_files``."""
    with store.publishing() as staged:
        validated_files = materialize(csv_text.validate_files(files))
        staged.set_aside("rejected_files", csv_text.rejected_files(validated_files))
    return csv_text.read_records(validated_files)


def import_files(files: DataFrame, store: SnapshotStore) -> DataFrame:
    """Publish the typed ``records``, ``quarantine`` and ``rejected_files`` in a single snapshot."""
    with store.publishing() as staged:
        records, extra_headers = parse_downloads(files, staged)
        extra_columns = resolve_column_names(extra_headers)
        typed_df = quarantine_invalid_records(records, extra_columns, staged)
        return staged.write(
            "records", csv_text.expand_extra_columns(typed_df, extra_columns)
        )


def consolidate_files(files: DataFrame, store: SnapshotStore) -> DataFrame:
    """Publish one CSV history with the union of all valid files' columns, and read it back.

    Deduplicates by key, keeping the first record in the newest file containing that key. Values
    remain strings. The ``MergeCounts`` are stored in the snapshot's ``facts`` metadata.
    """
    observation = Observation()
    with store.publishing() as staged:
        records, extra_headers = parse_downloads(files, staged)
        count_exprs = {"n_copies": "count(*)", "n_fresh": "count(*)"}
        deduplicated_df = keep_first(
            normalize_keys(records), order=NEWEST_FILE_FIRST, **count_exprs
        )
        history = observe_merge_counts(deduplicated_df, observation).drop(
            *csv_text.LINEAGE_COLUMNS
        )
        history = csv_text.expand_extra_columns(
            history, resolve_column_names(extra_headers)
        )
        write_csv(
            history, staged.path_of("csv"), header=[*HISTORY_COLUMNS, *extra_headers]
        )
        staged.facts.update(observation.get, csv=f"{staged.name}/csv")
    return read_csv(
        store.spark, staged.path_of("csv"), [*HISTORY_COLUMNS, *extra_headers]
    )


def csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read history CSV files as strings using each file's own header, rejecting malformed files."""
    store = SnapshotStore(spark, output or new_temp_path(spark, "csv-scan"))
    return scan_files(read_table(spark, data_dir, "csv_files"), store).selectExpr(
        *RECORD_COLUMNS
    )


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV download and report how its columns differ from the history schema."""
    return csv_text.describe_files(
        csv_text.validate_files(read_table(spark, data_dir, "csv_files"))
    )


def import_legacy_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert an untyped CSV history to a typed table, quarantining invalid records."""
    store = SnapshotStore(spark, output or new_temp_path(spark, "imported-history"))
    return import_files(read_table(spark, data_dir, "csv_files"), store).selectExpr(
        *RECORD_COLUMNS
    )


def merge_csv_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consolidate CSV downloads into one CSV history, and return its history columns and remarks."""
    store = SnapshotStore(spark, output or new_temp_path(spark, "csv-history"))
    return select_history_with_remarks(
        consolidate_files(read_table(spark, data_dir, "csv_files"), store)
    )


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace pandas-style null tokens such as ``NA`` in the stored history, counting them per row."""
    token_count_expr = " + ".join(
        f"IF({is_null_token(name)}, 1, 0)" for name in HISTORY_TEXT_COLUMNS
    )
    text_df = read_table(spark, data_dir, "stored_history").selectExpr(
        "line_no", *HISTORY_TEXT_COLUMNS, f"{token_count_expr} AS n_blanked"
    )
    return replace_null_tokens(text_df)
