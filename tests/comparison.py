"""Helpers for comparing Spark and DuckDB results by schema and rows, ignoring row order."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from caseledger.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def read_published_history(store_dir: str | Path) -> pa.Table:
    """Read the history table without Spark, from the files listed in the pointer file."""
    pointer = json.loads(Path(store_dir, "_CURRENT.json").read_text())
    history = pq.read_table(
        [f"{store_dir}/{part}" for part in pointer["tables"]["history"]["parts"]]
    )
    assert history.num_rows == pointer["facts"]["rows_kept"]
    return history


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return a table's rows as tuples in a deterministic order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    return sorted(rows, key=_sort_key)


def sort_rows(rows) -> list[tuple]:
    """Sort literal rows in the same order as ``to_sorted_rows``."""
    return sorted(map(tuple, rows), key=_sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same schema and rows, comparing floats with a tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=True
    ):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"{field.type.value_type}[]"
                if pa.types.is_list(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    keys = [
        (0,) if v is None else (1, repr(v) if isinstance(v, list | dict) else v)
        for v in row
    ]
    floats_last = sorted(range(len(row)), key=lambda i: isinstance(row[i], float))
    return tuple((i, keys[i]) for i in floats_last)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
