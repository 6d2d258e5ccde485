"""Migrate a CSV history to the typed store without data loss.

Extra columns are preserved as strings. Unparseable input is written to ``rejected_files`` and
``quarantine`` in the same snapshot. Existing rows take precedence on key conflicts, so migrating a
legacy history after a refresh never overwrites refreshed data.
"""

from pyspark.sql import DataFrame, SparkSession

from caseledger import defaults
from caseledger.functions.parsing import is_null_placeholder, parse_lenient
from caseledger.functions.sql import evaluate_once, matching_condition_names
from caseledger.operators.merge import MergeCounts, keep_first
from caseledger.plans import csv_import
from caseledger.plans.refresh import refresh
from caseledger.schemas import HISTORY, HISTORY_COLUMNS, TEXT
from caseledger.scope import ExtractScope
from caseledger.sources.csv_files import STANDARD_CSV, CsvFormat, read_csv
from caseledger.sources.csv_text import LINEAGE_COLUMNS, expand_extra_columns
from caseledger.sources.extra_columns import resolve_column_names, header_of
from caseledger.sources.history_store import HISTORY_TABLE, HistoryStore
from caseledger.sources.snapshots import StagedSnapshot, SnapshotStore
from caseledger.sources.tables import read_source, read_table
from caseledger.workspace import materialize, new_temp_path


def migrate_files(
    files: DataFrame, store: HistoryStore, csv_format: CsvFormat = STANDARD_CSV
) -> MergeCounts:
    """Merge CSV downloads into the typed history, using each key's first record in its newest file."""
    with store.snapshots.publishing() as staged:
        return _migrate_records(
            *csv_import.parse_downloads(files, staged, csv_format), store, staged
        )


def migrate_history_file(
    path: str, store: HistoryStore, csv_format: CsvFormat = STANDARD_CSV
) -> MergeCounts:
    """Merge a single CSV file of any size into the typed history, using each key's first record."""
    with store.snapshots.publishing() as staged:
        records, extra_headers = csv_import.read_file_records(
            store.snapshots.spark, path, csv_format
        )
        return _migrate_records(records, extra_headers, store, staged)


def read_published_csv(
    store: SnapshotStore, csv_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Read the CSV history via the store's pointer file, as an external consumer would."""
    snapshot = store.pointed_at()
    header = [header_of(name) for name in snapshot.schema_of(HISTORY_TABLE.name).names]
    return read_csv(
        store.spark, f"{store.folder}/{snapshot.facts['csv']}", header, csv_format
    )


def repair_records(quarantined_df: DataFrame) -> DataFrame:
    """Reparse quarantined records from ``validate_records`` with lenient parsing.

    Adds the parsed values as the ``mended`` struct, the per-column outcomes and a ``usable`` flag.
    ``repaired_columns`` lists columns that failed strict parsing only because of padding, a
    day-first date or a null placeholder. Other invalid values are never guessed, and their columns
    are listed in ``lost_columns``.
    """
    parsed_fields = ", ".join(
        f"coalesce(typed.{c.name}, {parse_lenient(c.name, c.dataType)}) AS {c.name}"
        for c in HISTORY
    )
    repaired_conditions, lost_conditions = {}, {}
    for name, data_type in (
        (c.name, c.dataType) for c in HISTORY if c.dataType != TEXT
    ):
        failed_strict_parse = f"{name} IS NOT NULL AND typed.{name} IS NULL"
        is_resolved = (
            f"(mended.{name} IS NOT NULL OR {is_null_placeholder(name, data_type)})"
        )
        repaired_conditions[name] = f"{failed_strict_parse} AND {is_resolved}"
        lost_conditions[name] = f"{failed_strict_parse} AND NOT {is_resolved}"
    reparsed_df = quarantined_df.selectExpr(
        "*", f"{evaluate_once(f'struct({parsed_fields})')} AS mended"
    )
    return reparsed_df.selectExpr(
        "*",
        f"{matching_condition_names(repaired_conditions)} AS repaired_columns",
        f"{matching_condition_names(lost_conditions)} AS lost_columns",
        f"mended.id_tramitacao IS NOT NULL AND NOT ({lost_conditions['id_workflow_instancia']}) AS usable",
    )


def recover_files(files: DataFrame, store: SnapshotStore) -> DataFrame:
    """Repair the records an import would quarantine, and return all of them with typed columns.

    Publishes usable records as ``records``. The raw text of records that are unusable or have an
    unrecoverable value is published as ``raw_records``. Both tables include the extra columns.
    """
    status_columns = ("repaired_columns", "lost_columns", "usable")
    with store.publishing() as staged:
        records, extra_headers = csv_import.parse_downloads(files, staged)
        quarantined_df = csv_import.validate_records(records).filter(
            "size(bad_columns) > 0"
        )
        repaired_df = materialize(repair_records(quarantined_df))
        typed_df = repaired_df.selectExpr(
            *LINEAGE_COLUMNS, "mended.*", *status_columns, "extras"
        )
        raw_df = repaired_df.selectExpr(
            *LINEAGE_COLUMNS, *HISTORY_COLUMNS, *status_columns, "extras"
        )
        tables = {
            "records": typed_df.filter("usable"),
            "raw_records": raw_df.filter("NOT usable OR size(lost_columns) > 0"),
        }
        for name, df in tables.items():
            staged.write(
                name, expand_extra_columns(df, resolve_column_names(extra_headers))
            )
    return typed_df.selectExpr(*csv_import.RECORD_COLUMNS, *status_columns)


def adopt_csv_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the CSV downloads as a typed history, deduplicated by key with all columns preserved."""
    store = HistoryStore(spark, output or new_temp_path(spark, "history"))
    migrate_files(read_table(spark, data_dir, "csv_files"), store)
    return store.read()


def refresh_adopted_history(
    spark: SparkSession,
    data_dir: str,
    scope: ExtractScope = defaults.SCOPE,
    output: str | None = None,
) -> DataFrame:
    """Migrate and refresh the CSV history, then return the published history columns and remarks."""
    store = HistoryStore(
        spark, output or new_temp_path(spark, "history"), delivery=STANDARD_CSV
    )
    migrate_files(read_table(spark, data_dir, "csv_files"), store)
    refresh(store, read_source(spark, data_dir), scope)
    return csv_import.select_history_with_remarks(read_published_csv(store.snapshots))


def recover_quarantined_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover the CSV records an import would quarantine, listing repaired and unrecoverable columns."""
    store = SnapshotStore(spark, output or new_temp_path(spark, "recovered-records"))
    return recover_files(read_table(spark, data_dir, "csv_files"), store)


def _migrate_records(
    records: DataFrame,
    extra_headers: list[str],
    store: HistoryStore,
    staged: StagedSnapshot,
) -> MergeCounts:
    extra_columns = resolve_column_names(
        extra_headers, store.as_of(staged.parent).columns
    )
    typed_df = csv_import.quarantine_invalid_records(records, extra_columns, staged)
    deduplicated_df = keep_first(typed_df, order=csv_import.NEWEST_FILE_FIRST).drop(
        *LINEAGE_COLUMNS
    )
    return store.write_merge(
        staged, expand_extra_columns(deduplicated_df, extra_columns), old_wins=True
    )
