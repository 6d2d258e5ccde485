"""Tests for writing and reading CSV files. The edge-case strings are synthetic."""

import itertools
from pathlib import Path

import pytest

from caseledger.plans.export import publish_by_group, publish_csv
from caseledger.schemas import HISTORY, HISTORY_COLUMNS
from caseledger.sources.csv_files import CsvFormat, read_csv, write_csv
from caseledger.sources.snapshots import SnapshotStore
from tests.builders import at, table
from tests.comparison import assert_tables_equal, to_sorted_rows


def read_csv_bytes(directory: str | Path) -> list[bytes]:
    return [path.read_bytes() for path in sorted(Path(directory).glob("*.csv"))]


def test_round_trip_preserves_all_short_strings(spark, tmp_path):
    alphabet = 'a ,"\\\r\n\x00#'
    texts = (
        "".join(chars)
        for n in range(1, 5)
        for chars in itertools.product(alphabet, repeat=n)
    )
    df = table(spark, "first STRING, last STRING", [(text, text) for text in texts])
    write_csv(df, str(tmp_path / "out"))
    assert_tables_equal(read_csv(spark, str(tmp_path / "out"), df.columns), df)


def test_publishes_standard_csv_bytes(spark, tmp_path):
    row = (3_000_000_000, at("2025-03-09 02:30:00.9"), ' a "b",\r\nc\\ ', None, "")
    df = table(spark, "n BIGINT, t TIMESTAMP_NTZ, a STRING, b STRING, c STRING", [row])
    store = SnapshotStore(spark, tmp_path)
    publish_csv(df.coalesce(1), store)
    assert read_csv_bytes(store.current().path_of("csv")) == [
        b'n,t,a,b,c\n3000000000,2025-03-09 02:30:00," a ""b"",\nc\\ ",,\n'
    ]
    assert store.current().facts == {"rows_written": 1}


def test_publishes_empty_table_as_header_only(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    assert publish_csv(table(spark, "a INT, b STRING", []), store).collect() == []
    assert read_csv_bytes(store.current().path_of("csv")) == [b"a,b\n"]
    assert store.current().facts == {"rows_written": 0}


def test_infers_external_file_columns_from_header(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(b'b,a\n"x\ny",NA\n007,\n')
    df = read_csv(spark, str(tmp_path / "old.csv"))
    assert (df.columns, to_sorted_rows(df)) == (
        ["b", "a"],
        [("007", None), ("x\ny", "NA")],
    )


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "UTF-16"])
def test_partitions_output_by_work_group_in_custom_format(spark, tmp_path, encoding):
    history_df = table(
        spark, HISTORY, [{"GrupoTrabalho": 10, "texto": "ação;\n"}, {"texto": "b"}]
    )
    store = SnapshotStore(spark, tmp_path)
    manifest_df = publish_by_group(
        history_df, store, CsvFormat(encoding, separator=";", null_text="-")
    )
    assert to_sorted_rows(manifest_df) == [
        (None, 1, 0, 1, None, None),
        (10, 1, 1, 6, None, None),
    ]
    csv_dir = Path(store.current().path_of("csv"))
    assert {path.name for path in csv_dir.glob("work*")} == {
        "work_group=10",
        "work_group=none",
    }
    [content] = read_csv_bytes(csv_dir / "work_group=10")
    expected_record = "10;" + "-;" * 22 + '"ação;\n";-;-\n'
    assert (
        content.decode(encoding) == ";".join(HISTORY_COLUMNS) + "\n" + expected_record
    )
