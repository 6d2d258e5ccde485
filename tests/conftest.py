"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from caseledger.operators.frames import SORT_BYTES_SETTING
from caseledger.operators.sequences import MIN_CHUNK_ROWS_SETTING
from caseledger.session import build_session, setting
from caseledger.sources.ranged_table import FILE_ROWS_SETTING
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import write_test_tables
from tests.comparison import to_sorted_rows


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with DST to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths on small inputs: salting, chunking and multi-file output."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, MIN_CHUNK_ROWS_SETTING, "2"),
        setting(spark, FILE_ROWS_SETTING, "40"),
    ):
        yield


@pytest.fixture
def as_if_repetitive(spark, as_if_large):
    """Simulate tables too large for one task that AQE would still coalesce into one partition."""
    with (
        setting(
            spark, "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
        ),
        setting(spark, SORT_BYTES_SETTING, "50000"),
    ):
        yield


@pytest.fixture
def rows_per_task(monkeypatch) -> list[int]:
    """Record the number of rows each task writes, across all Parquet writes in a test."""
    counts = []
    write_parquet = DataFrameWriter.parquet

    def write_and_count(writer, path):
        write_parquet(writer, path)
        parts = Path(urlparse(path).path).glob("*.parquet")
        counts.extend(pq.read_metadata(part).num_rows for part in parts)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return counts


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_test_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_test_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Provide each dataset's directory. The edge-case dataset uses the large-table code paths."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def result_of(spark, tmp_path):
    """Run a query on literal tables. Cases 1 to 4 map to work groups 10, 20, 30 and null."""

    def run_query(query, *columns: str, **tables) -> list[tuple]:
        cases = [(1, 10), (2, 20), (3, 30), (4, None)]
        result = query(spark, write_test_tables(tmp_path, cad_processo=cases, **tables))
        return to_sorted_rows(result.select(*columns or "*"))

    return run_query
