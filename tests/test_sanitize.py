"""Sanitization by column type. The malformed strings are synthetic."""

from datetime import date

import pytest

from caseledger.functions.sql import literal
from caseledger.operators.sanitize import replace_null_tokens, clean, sanitize
from caseledger.session import setting
from caseledger.sources.tables import read_table
from tests.builders import at, table
from tests.comparison import assert_tables_equal


def sanitize_value(spark, data_type: str, value: object) -> object:
    return sanitize(table(spark, f"`a.b``c` {data_type}", [(value,)])).first()[0]


@pytest.mark.parametrize(
    ("kind", "value", "expected"),
    [
        ("STRING", "a\x00b\x0b\x1fc", "abc"),
        ("STRING", "a\r\nb\rc", "a\nb\nc"),
        ("STRING", "a\r\x00\nb", "a\nb"),
        ("STRING", " ação\t\x7f ", " ação\t\x7f "),
        ("STRING", "", ""),
        ("TIMESTAMP_NTZ", at("1899-12-31 23:59:59.999999"), None),
        ("TIMESTAMP_NTZ", at("1900-01-01"), "1900-01-01 00:00:00"),
        ("TIMESTAMP_NTZ", at("1969-12-31 23:59:59.9"), "1969-12-31 23:59:59"),
        ("TIMESTAMP_NTZ", at("2025-01-01 10:00:00.999999"), "2025-01-01 10:00:00"),
        ("TIMESTAMP", at("2025-01-01 00:00:00-03:00"), "2025-01-01 03:00:00"),
        ("DATE", date(1899, 12, 31), None),
        ("DATE", date(1900, 1, 1), "1900-01-01"),
        ("ARRAY<STRING>", ["a", None, "\x1f"], '["a",null,"\\u001F"]'),
        ("MAP<STRING, INT>", {"a": None, "b": 1}, '{"a":null,"b":1}'),
        ("STRUCT<a: INT, b: STRING>", {"a": 1}, '{"a":1,"b":null}'),
        ("BINARY", b"a\xab", "61AB"),
        ("BIGINT", 2**62, 2**62),
    ],
)
def test_sanitizes_values_by_data_type(spark, kind, value, expected):
    assert sanitize_value(spark, kind, value) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Kathmandu"])
def test_session_time_zone_does_not_shift_timestamps(spark, zone):
    with setting(spark, "spark.sql.session.timeZone", zone):
        dst_gap = sanitize_value(spark, "TIMESTAMP_NTZ", at("2018-11-04 00:30:00.5"))
        dst_overlap = sanitize_value(
            spark, "TIMESTAMP", at("2018-02-18 02:30:00+00:00")
        )
    assert (dst_gap, dst_overlap) == ("2018-11-04 00:30:00", "2018-02-18 02:30:00")


def test_clean_is_idempotent(spark, awkward_dir):
    cleaned_df = clean(read_table(spark, awkward_dir, "tramitacao"))
    assert_tables_equal(clean(cleaned_df), cleaned_df)


def test_null_tokens_are_replaced_only_on_exact_match(spark):
    df = table(spark, "text STRING", [("NA",), ("",), ("-1.#IND",), ("na",), (" NA",)])
    assert [row.text for row in replace_null_tokens(df).collect()] == [None] * 3 + [
        "na",
        " NA",
    ]


@pytest.mark.parametrize(
    "value", ["it's", "\\", "a\nb\x00", "${spark.master}", "\\u0041", "\\%", 1e-9]
)
def test_sql_literal_round_trips(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value
