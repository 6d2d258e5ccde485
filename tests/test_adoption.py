"""Tests that ``adopt`` imports a CSV history without data loss. Malformed files are synthetic."""

import csv
import json
import random
from datetime import date

import pytest

from caseledger.cli import main
from caseledger.plans import adoption
from caseledger.plans.refresh import refresh
from caseledger.schemas import CSV_FILES, HISTORY_COLUMNS, HISTORY_KEY
from caseledger.scope import ExtractScope
from caseledger.session import setting
from caseledger.sources.csv_files import STANDARD_CSV, CsvFormat
from caseledger.sources.extra_columns import resolve_column_names, header_of
from caseledger.sources.history_store import HistoryStore
from caseledger.sources.large_csv import RejectedFileError, split_records
from caseledger.sources.snapshots import SnapshotStore
from caseledger.sources.tables import read_source
from tests import plain_csv
from tests.builders import make_activity, at, table, write_test_tables
from tests.comparison import sort_rows, to_sorted_rows
from tests.test_csv_import import KEY_HEADER, parse_typed_record

HEADER = f"{KEY_HEADER},texto\n".encode()


@pytest.fixture
def store(spark, tmp_path):
    return HistoryStore(spark, tmp_path / "history", delivery=STANDARD_CSV)


@pytest.fixture(params=["--file", "--downloads"])
def route(request) -> str:
    return request.param


@pytest.fixture
def adopt(route, store, tmp_path):
    def run_adopt(content: bytes, *options: str) -> None:
        (tmp_path / "old.csv").write_bytes(content)
        source_path = tmp_path / "old.csv" if route == "--file" else tmp_path
        main(
            [
                "adopt",
                route,
                str(source_path),
                "--output",
                store.snapshots.folder,
                *options,
            ]
        )

    return run_adopt


def refresh_first_activity(spark, store, tmp_path) -> None:
    activities = [make_activity(1, texto="fresh")]
    tables_dir = write_test_tables(
        tmp_path / "tables", tramitacao=activities, cad_processo=[(1, 10)]
    )
    refresh(
        store, read_source(spark, tables_dir), ExtractScope((10,), date(2025, 6, 1))
    )


def read_published_csv(tmp_path, *columns: str) -> list[tuple]:
    """Read the given columns of the published CSV history via the pointer file, without Spark."""
    pointer = json.loads((tmp_path / "history/_CURRENT.json").read_text())
    records = []
    for path in (tmp_path / "history" / pointer["facts"]["csv"]).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += [
                tuple(record[name] for name in columns)
                for record in csv.DictReader(file)
            ]
    return sorted(records)


def test_refresh_preserves_extra_columns_and_short_records(
    spark, adopt, store, tmp_path
):
    extra_columns = ("observação geral", "id", "line_no", "a.b")
    adopt(
        f"{KEY_HEADER},{','.join(extra_columns)}\n1,100,a,b,c,d\n2,,e,f,g,h\n3,,short\n4".encode()
    )
    refresh_first_activity(spark, store, tmp_path)
    assert read_published_csv(tmp_path, "id_tramitacao", *extra_columns) == [
        ("1", "", "", "", ""),
        ("2", "e", "f", "g", "h"),
        ("3", "short", "", "", ""),
        ("4", "", "", "", ""),
    ]


def test_adopt_does_not_overwrite_existing_rows(spark, adopt, store, tmp_path):
    refresh_first_activity(spark, store, tmp_path)
    adopt(HEADER + b"1,100.0,stale\n2,,old")
    assert read_published_csv(tmp_path, "id_tramitacao", "texto") == [
        ("1", "fresh"),
        ("2", "old"),
    ]


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (HEADER + b'1,,"unclosed\n2,,b\n3,,c\n', "bad_syntax"),
        (HEADER + b'1,,5" disk\n2,,3" disk\n', "bad_syntax"),
        (HEADER + "1,,ação\n".encode("latin-1"), "bad_encoding"),
        (HEADER + b"1,,a,b\n", "long_record"),
        (b"id_tramitacao,texto\n1,a\n", "missing_key"),
        (b"\n\r\n", "empty"),
    ],
)
def test_malformed_file_raises_or_is_recorded_as_rejected(
    adopt, route, store, content, reason
):
    if route == "--file":
        with pytest.raises(RejectedFileError, match=reason):
            adopt(content)
        assert store.snapshots.current() is None
    else:
        adopt(content)
        assert to_sorted_rows(
            store.snapshots.read("rejected_files").select("reason")
        ) == [(reason,)]
        assert store.read().isEmpty()


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "UTF-16LE"])
def test_adopt_supports_custom_encoding_and_separator(adopt, store, encoding):
    content = 'id_tramitacao|id_workflow_instancia|texto\r\n1||"ação|,\r\n"\r\n2||-'
    adopt(
        content.encode(encoding),
        "--encoding",
        encoding,
        "--separator",
        "|",
        "--null-text=-",
    )
    assert to_sorted_rows(store.read().select("id_tramitacao", "texto")) == [
        (1, "ação|,\r\n"),
        (2, None),
    ]


def test_multi_partition_read_matches_reference_parser(spark, as_if_large, tmp_path):
    rng = random.Random(0)
    fields = ["", "a", " \x00\\", '""', '"\n"', '"\r\n\n""x"",\r"'] * 9
    fields.append('"1,2\n3,4\n' + "é\n" * 400 + '"')
    records = (",".join(rng.choices(fields, k=rng.randint(1, 3))) for _ in range(400))
    text = (
        "\ufeff\n"
        + HEADER.decode()
        + "".join(r + rng.choice(["\n", "\r\n"]) for r in records)
    )
    (tmp_path / "old.csv").write_bytes(text.encode())
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        header, records_df = split_records(
            spark, str(tmp_path / "old.csv"), CsvFormat()
        )
    expected = plain_csv.parse_download(text)
    assert (header, to_sorted_rows(records_df)) == (
        expected.header,
        list(enumerate(expected.lines, 1)),
    )


@pytest.mark.parametrize(
    "note", ["same " * 100, "same\n" * 2], ids=["one line", "three lines"]
)
def test_repetitive_file_does_not_cause_task_skew(
    spark, as_if_repetitive, rows_per_task, tmp_path, note
):
    record_numbers = range(1, 2001)
    records = "".join(f'{record_no},,"{note}"\n' for record_no in record_numbers)
    (tmp_path / "old.csv").write_bytes(HEADER + records.encode())
    with setting(spark, "spark.sql.files.maxPartitionBytes", str(len(records) // 20)):
        _, records_df = split_records(spark, str(tmp_path / "old.csv"))
    assert to_sorted_rows(records_df) == [
        (record_no, [str(record_no), "", note]) for record_no in record_numbers
    ]
    assert max(rows_per_task) < len(record_numbers) / 2


def test_extra_column_names_are_stable_across_imports():
    initial_names = resolve_column_names(["Note", "", "_x", "a~1", "TEXTO"])
    assert initial_names == ["Note", "~1", "_x~1", "a~1~1", "TEXTO~1"]
    assert resolve_column_names(["note", "Note", "TEXTO"], existing=initial_names) == [
        "note~1",
        "Note",
        "TEXTO~1",
    ]


def test_adopt_keeps_latest_valid_record_per_key_with_all_columns(spark, data_dir):
    column_names = {
        name for file in plain_csv.downloads(data_dir).values() for name in file.header
    }
    extra_columns = sorted(column_names - set(HISTORY_COLUMNS))
    latest_by_key = {}
    for _, _, record in plain_csv.read_numbered_records(data_dir):
        values, bad_columns = parse_typed_record(record)
        if not bad_columns:
            row = (*values.values(), *map(record.get, extra_columns))
            latest_by_key.setdefault(tuple(map(values.get, HISTORY_KEY)), row)
    history_df = adoption.adopt_csv_history(spark, data_dir)
    assert list(map(header_of, history_df.columns)) == [
        *HISTORY_COLUMNS,
        *extra_columns,
    ]
    assert to_sorted_rows(history_df) == sort_rows(latest_by_key.values())


def test_recovery_covers_exactly_the_quarantined_records_and_fields(spark, data_dir):
    expected = [
        (
            file_id,
            record_no,
            sorted(name for name in bad_columns if record[name] is not None),
        )
        for file_id, record_no, record in plain_csv.read_numbered_records(data_dir)
        if (bad_columns := parse_typed_record(record)[1])
    ]
    bad_columns_expr = "sort_array(concat(repaired_columns, lost_columns))"
    recovered_df = adoption.recover_quarantined_records(spark, data_dir)
    assert to_sorted_rows(
        recovered_df.selectExpr("file_id", "record_no", bad_columns_expr)
    ) == sort_rows(expected)


def test_recovery_repairs_unambiguous_values_and_nulls_unrecoverable_ones(
    spark, tmp_path
):
    columns = [*HISTORY_KEY, "QtdAgendas", "cumprido_em"]
    records = [
        " 1 ,NA, 2.0,31/12/2025 23:59,a",
        "2,7,12.5,29/02/2025 10:00,b",
        '3,"3,00E+09",  , 0000-00-00 00:00:00,c',
        "nan,7,0000-00-00 00:00:00,01/01/0000 00:00,d",
        "5,7,\t1, 2025-01-02 ,e",
        "6,7,1,2025-01-02,readable",
    ]
    content = "\n".join([",".join([*columns, "remark"]), *records])
    store = SnapshotStore(spark, tmp_path)
    recovered_df = adoption.recover_files(
        table(spark, CSV_FILES, [(1, "a.csv", content)]), store
    )
    id_col, workflow_col, count_col, time_col = columns
    result_df = recovered_df.select(
        "record_no", *columns, "repaired_columns", "lost_columns", "usable"
    )
    assert [row[1:] for row in to_sorted_rows(result_df)] == [
        (
            1,
            None,
            2,
            at("2025-12-31 23:59"),
            [workflow_col, id_col, count_col, time_col],
            [],
            True,
        ),
        (2, 7, None, None, [], [count_col, time_col], True),
        (3, None, None, None, [count_col, time_col], [workflow_col], False),
        (None, 7, None, None, [id_col], [count_col, time_col], False),
        (5, 7, None, at("2025-01-02"), [time_col], [count_col], True),
    ]
    assert to_sorted_rows(store.read("records").select(id_col, "remark")) == [
        (1, "a"),
        (2, "b"),
        (5, "e"),
    ]
    raw_df = store.read("raw_records").select("remark", count_col)
    assert to_sorted_rows(raw_df) == [
        ("b", "12.5"),
        ("c", "  "),
        ("d", "0000-00-00 00:00:00"),
        ("e", "\t1"),
    ]
