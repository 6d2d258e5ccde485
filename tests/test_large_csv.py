"""Large CSV files are read in few passes. The edge-case and malformed inputs are synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from caseledger.session import setting
from caseledger.sources.large_csv import RejectedFileError, split_records
from tests.comparison import to_sorted_rows

# 300 records; every tenth spans two lines.
VALID_CSV = b"a,b\n" + (b'1,"x,y"\n' * 9 + b'2,"x\ny"\n') * 30


@pytest.fixture
def split(spark, tmp_path):
    def write_and_split(content: bytes):
        (tmp_path / "old.csv").write_bytes(content)
        with setting(
            spark, "spark.sql.files.maxPartitionBytes", str(len(content) // 3 + 1)
        ):
            return split_records(spark, str(tmp_path / "old.csv"))

    return write_and_split


@pytest.fixture
def scans(spark, monkeypatch, capsys) -> list[list[str]]:
    """Record the columns of each file scan triggered by collecting or writing a DataFrame."""
    df_class = type(spark.range(0))
    recorded_scans = []

    def record_scans(action):
        def wrapper(df):
            result = action(df)
            df.explain()
            plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
            for columns in re.findall(r"FileScan \w+ \[(.*?)\]", plan):
                recorded_scans.append(re.findall(r"(\w+)#", columns))
            return result

        return wrapper

    def collect_and_write(writer, path, write_parquet=DataFrameWriter.parquet):
        # Collect first, because a write does not expose its final executed plan.
        writer._df.collect()
        write_parquet(writer, path)

    monkeypatch.setattr(df_class, "collect", record_scans(df_class.collect))
    monkeypatch.setattr(df_class, "toArrow", record_scans(df_class.toArrow))
    monkeypatch.setattr(DataFrameWriter, "parquet", collect_and_write)
    return recorded_scans


def test_validation_and_sizing_need_no_extra_scans(split, as_if_large, scans):
    split(VALID_CSV)
    # Scans: the input file, a sample for partition boundaries, two sums, all lines, multiline records.
    assert len(scans) == 6
    assert sum("line" in columns for columns in scans) == 2


def test_only_multiline_records_are_materialized_a_third_time(split, rows_per_task):
    split(VALID_CSV)
    assert sum(rows_per_task) == 2 * VALID_CSV.count(b"\n") + 30


@pytest.mark.parametrize(
    ("content", "header", "records"),
    [
        (b"a,b", ["a", "b"], []),
        (b'""\n\n""\n', [""], [[""]]),
        (b'\n"a\r\n\nb",c\r\n1,2', ["a\r\n\nb", "c"], [["1", "2"]]),
        (
            b"a,b\n1,\n\r\n1,\n,\n1\r\n",
            ["a", "b"],
            [["1", ""], ["1", ""], ["", ""], ["1"]],
        ),
        (b'a,b\n"\n","\r\n"\r\n"\n","\r\n"\n', ["a", "b"], [["\n", "\r\n"]] * 2),
    ],
    ids=[
        "no records",
        "empty fields",
        "broken header",
        "repeats and blanks",
        "all broken",
    ],
)
def test_preserves_all_records_in_edge_case_files(
    split, as_if_large, content, header, records
):
    actual_header, records_df = split(content)
    assert (actual_header, to_sorted_rows(records_df)) == (
        header,
        list(enumerate(records, 1)),
    )


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (b"", "empty: it has no header"),
        (b'a,b\n1\n"\n",2,3\n1,2,3,4\n', "long_record: record 2 is"),
        (b'a,b\n1\n2\n"\n",2,3\n', "long_record: record 3 is"),
        (b'"a\nb"\n1\n1,2\n', "long_record: record 2 is"),
        (
            b'a\n1,2\n"\n"\n\n\xff\nx"y"\n',
            "bad_encoding: invalid bytes in line 6, record 3",
        ),
        (b'a\nx"y"\n\xff\n', "bad_syntax: a stray quote .* in line 2, record 1"),
        (b'a\n1\n"2\n3\n', "bad_syntax: a quote is still unclosed in line 4, record 2"),
    ],
)
def test_rejected_file_reports_first_error(split, content, message):
    with pytest.raises(RejectedFileError, match=message):
        split(content)
