"""Helpers for running the library's Python code in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sized
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseledger.workspace import distribute_library

# Approximate size of each input or output batch that a task buffers as Python objects.
BATCH_BYTES = 4 << 20
BYTES_PER_VALUE = 32

Item = TypeVar("Item")


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, using Arrow for serialization."""
    distribute_library(df.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in _iter_rows(batch))
        for chunk in chunk_by_size(results, _estimate_size, BATCH_BYTES):
            arrays = map(pa.array, zip(*chunk, strict=True), arrow_schema.types)
            yield pa.RecordBatch.from_arrays(list(arrays), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def chunk_by_size(
    items: Iterable[Item], size_func: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Yield consecutive chunks of items, ending each once its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_func(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def iter_text_batches(documents: Iterable[tuple]) -> Iterator[tuple[tuple, tuple]]:
    """Group (id, text) rows into (ids, texts) batches of a few megabytes each."""
    return (
        tuple(zip(*chunk, strict=True))
        for chunk in chunk_by_size(documents, _estimate_size, BATCH_BYTES)
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    if batch.nbytes <= BATCH_BYTES or batch.num_rows <= 1:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)
    else:
        yield from _iter_rows(batch.slice(0, batch.num_rows // 2))
        yield from _iter_rows(batch.slice(batch.num_rows // 2))


def _estimate_size(value: object) -> int:
    if isinstance(value, tuple | list):
        return sum(map(_estimate_size, value))
    return BYTES_PER_VALUE + (len(value) if isinstance(value, Sized) else 0)
