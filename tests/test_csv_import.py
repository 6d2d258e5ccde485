"""Tests for importing CSV downloads. Malformed files are synthetic."""

import csv
import itertools
import re
from datetime import datetime
from pathlib import Path

from caseledger.plans import csv_import
from caseledger.schemas import (
    CSV_FILES,
    HISTORY,
    HISTORY_COLUMNS,
    HISTORY_KEY,
    INT,
    TEXT,
    TIMESTAMP_NTZ,
)
from caseledger.sources import csv_text
from caseledger.sources.snapshots import SnapshotStore
from tests import plain_csv
from tests.builders import table
from tests.comparison import sort_rows, to_sorted_rows

KEY_HEADER = ",".join(HISTORY_KEY)


def typed(text: str | None, data_type: object) -> object:
    """Parse a CSV field as ``data_type``, raising ValueError if it is invalid."""
    if text is None or data_type == TEXT:
        return text
    if data_type == TIMESTAMP_NTZ and re.fullmatch(
        r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", text, re.ASCII
    ):
        return datetime.strptime((text + " 00:00:00")[:19], "%Y-%m-%d %H:%M:%S")
    if data_type != TIMESTAMP_NTZ and re.fullmatch(r"-?\d+(\.0)?", text, re.ASCII):
        number = int(text.removesuffix(".0"))
        limit = 2**31 if data_type == INT else 2**63
        if -limit <= number < limit:
            return number
    raise ValueError(text)


def parse_typed_record(record: dict) -> tuple[dict, list[str]]:
    values, bad_columns = {}, []
    for column in HISTORY:
        try:
            values[column.name] = typed(record.get(column.name), column.dataType)
        except ValueError:
            bad_columns.append(column.name)
        if column.name == "id_tramitacao" and record[column.name] is None:
            bad_columns.append(column.name)
    return values, bad_columns


def test_matches_reference_parser_on_all_short_inputs(spark):
    bodies = (
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('a,"\r\n', repeat=n)
    )
    contents = [f"{KEY_HEADER},texto\n{body}" for body in bodies]
    files_df = table(
        spark,
        CSV_FILES,
        [(file_id, "", content) for file_id, content in enumerate(contents)],
    )
    validated_df = csv_text.validate_files(files_df)
    expected = [plain_csv.parse_download(content) for content in contents]
    statuses = to_sorted_rows(validated_df.select("file_id", "verdict"))
    assert statuses == [
        (file_id, download.verdict) for file_id, download in enumerate(expected)
    ]
    records_df = csv_text.read_records(validated_df).select(
        "file_id", "record_no", *HISTORY_KEY, "texto"
    )
    assert to_sorted_rows(records_df) == [
        (file_id, record_no, *record.values())
        for file_id, download in enumerate(expected)
        for record_no, record in enumerate(download.records(), 1)
    ]


def test_reads_large_fields_and_files_without_truncation(spark):
    content = (
        f'{KEY_HEADER},texto\n1,,"' + 'x""\n' * 500_000 + '"\n' + "2,3,y\n" * 100_000
    )
    validated_df = csv_text.validate_files(
        table(spark, CSV_FILES, [(1, "big.csv", content)])
    )
    sizes = (
        csv_text.read_records(validated_df)
        .selectExpr("count(*)", "max(length(texto))")
        .first()
    )
    assert tuple(sizes) == (100_001, 1_500_000)


def test_file_check(spark, data_dir):
    expected = [
        (
            (
                file_id,
                "ok",
                len(download.lines),
                sum(len(row) < len(download.header) for row in download.lines),
                [name for name in HISTORY_COLUMNS if name not in download.header],
                [name for name in download.header if name not in HISTORY_COLUMNS],
            )
            if download.verdict == "ok"
            else (file_id, download.verdict, None, None, None, None)
        )
        for file_id, download in plain_csv.downloads(data_dir).items()
    ]
    assert to_sorted_rows(csv_import.csv_file_check(spark, data_dir)) == sort_rows(
        expected
    )


def test_scan_returns_accepted_records_and_reports_rejected_files(
    spark, data_dir, tmp_path
):
    assert to_sorted_rows(
        csv_import.csv_scan(spark, data_dir, str(tmp_path))
    ) == sort_rows(
        (file_id, record_no, *map(record.get, HISTORY_COLUMNS))
        for file_id, record_no, record in plain_csv.read_numbered_records(data_dir)
    )
    rejected_df = (
        SnapshotStore(spark, tmp_path)
        .read("rejected_files")
        .select("file_id", "reason")
    )
    statuses = (
        (file_id, download.verdict)
        for file_id, download in plain_csv.downloads(data_dir).items()
    )
    assert to_sorted_rows(rejected_df) == sort_rows(
        entry for entry in statuses if entry[1] != "ok"
    )


def test_import_casts_or_quarantines_every_record(spark, data_dir, tmp_path):
    parsed_records = [
        (f, n, *parse_typed_record(record))
        for f, n, record in plain_csv.read_numbered_records(data_dir)
    ]
    imported_df = csv_import.import_legacy_history(spark, data_dir, str(tmp_path))
    assert to_sorted_rows(imported_df) == sort_rows(
        (f, n, *v.values())
        for f, n, v, bad_columns in parsed_records
        if not bad_columns
    )
    raw_records = {
        (f, n): record for f, n, record in plain_csv.read_numbered_records(data_dir)
    }
    quarantine_df = SnapshotStore(spark, tmp_path).read("quarantine")
    assert to_sorted_rows(
        quarantine_df.select(*csv_import.RECORD_COLUMNS, "bad_columns")
    ) == sort_rows(
        (f, n, *map(raw_records[f, n].get, HISTORY_COLUMNS), bad_columns)
        for f, n, _, bad_columns in parsed_records
        if bad_columns
    )


def test_rejects_file_with_too_many_columns_and_merges_remaining_files(spark, tmp_path):
    wide_header = ",".join(map(str, range(20_000)))
    contents = [
        f"{KEY_HEADER},remark\n1,,kept",
        f"{KEY_HEADER},{wide_header}\n1,,x",
        f"{KEY_HEADER}\n2,",
    ]
    files_df = table(
        spark,
        CSV_FILES,
        [(file_id, f"{file_id}.csv", text) for file_id, text in enumerate(contents)],
    )
    store = SnapshotStore(spark, tmp_path)
    history_df = csv_import.consolidate_files(files_df, store)
    assert history_df.columns == [*HISTORY_COLUMNS, "remark"]
    assert to_sorted_rows(history_df.select("id_tramitacao", "remark")) == [
        ("1", "kept"),
        ("2", None),
    ]
    rejected_df = store.read("rejected_files").select("file_name", "reason")
    assert to_sorted_rows(rejected_df) == [("1.csv", "too_many_columns")]


def test_merge_deduplicates_by_key_and_keeps_columns_from_all_files(
    spark, data_dir, tmp_path
):
    records_by_key = plain_csv.group_records_by_key(data_dir)
    latest_records = [
        entries[0][2] | dict(zip(HISTORY_KEY, key))
        for key, entries in records_by_key.items()
    ]
    assert to_sorted_rows(
        csv_import.merge_csv_history(spark, data_dir, str(tmp_path))
    ) == sort_rows(
        [row.get(name) or None for name in (*HISTORY_COLUMNS, "observacao")]
        for row in latest_records
    )

    snapshot = SnapshotStore(spark, tmp_path).current()
    column_names = {
        name for file in plain_csv.downloads(data_dir).values() for name in file.header
    }
    expected_header = [*HISTORY_COLUMNS, *sorted(column_names - set(HISTORY_COLUMNS))]
    written_rows = []
    for path in Path(snapshot.path_of("csv")).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            actual_header, *data_rows = csv.reader(file)
        assert actual_header == expected_header
        written_rows += data_rows
    assert sorted(written_rows) == sorted(
        [row.get(name) or "" for name in expected_header] for row in latest_records
    )
    n_read = sum(map(len, records_by_key.values()))
    counts = [
        snapshot.facts[name] for name in ("rows_read", "rows_kept", "rows_removed")
    ]
    assert counts == [n_read, len(latest_records), n_read - len(latest_records)]
