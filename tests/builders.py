"""Helpers for building small test tables from literal rows. Omitted columns default to null."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseledger.sources.tables import SCHEMAS

at = datetime.fromisoformat


def build_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(build_arrow_table(schema, rows), schema)


def write_test_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            build_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_traces(data_dir: str) -> dict[tuple[int, int], list[str]]:
    """Return the event codes for each (case, workflow), ordered by activity id."""
    traces = {}
    for row in sorted(
        read_rows(data_dir, "tramitacao"), key=lambda row: row["id_tramitacao"]
    ):
        trace_key = (row["id_processo"], row["id_workflow_instancia"])
        if None not in (*trace_key, row["evento"]):
            traces.setdefault(trace_key, []).append(row["evento"])
    return traces


def make_activity(
    activity_id: int,
    case: int | None = 1,
    workflow: int | None = 100,
    code: str | None = "MAIN",
    posted: str | None = "2025-01-10",
    **overrides: object,
) -> dict:
    return {
        "id_tramitacao": activity_id,
        "id_processo": case,
        "id_workflow_instancia": workflow,
        "evento": code,
        "data_hora_lan": posted and at(posted),
        **overrides,
    }


def make_history_line(
    line_no: int,
    activity_id: int | None,
    workflow: int | None = 100,
    group: int | None = 10,
    posted: str = "2025-01-10",
    **overrides: object,
) -> dict:
    return {
        "line_no": line_no,
        "id_tramitacao": activity_id,
        "id_workflow_instancia": workflow,
        "GrupoTrabalho": group,
        "MenorLancamentoPrincipal": at(posted),
        **overrides,
    }
