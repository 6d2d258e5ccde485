"""Read and write web archives in the WARC 1.1 format (ISO 28500).

Each task streams its own files. Every record is a separate gzip member, as replay tools expect.
"""

import base64
import gzip
import hashlib
import io
import itertools
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from caseledger.llm.task_files import create_output_folder, create_file, open_file
from caseledger.llm.tasks import map_partitions

COMPRESSION_LEVEL = 3
READ_BYTES = 1 << 20

# Maps record fields to WARC headers. WARC-Page-ID is an extension specific to this library.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
    "page_id": "WARC-Page-ID",
}

_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")
_END_OF_HEAD = re.compile(rb"\r?\n\r?\n")


class Record(NamedTuple):
    """A WARC record's headers and content block, split into ``http_head`` and ``payload``."""

    record_type: str | None = None
    record_id: str | None = None
    date: str | None = None
    url: str | None = None
    payload_digest: str | None = None
    profile: str | None = None
    refers_to: str | None = None
    refers_to_url: str | None = None
    refers_to_date: str | None = None
    content_type: str | None = None
    page_id: int | None = None
    http_head: bytes | None = None
    payload: bytes | None = None


_FIELD_TYPES = dict.fromkeys(Record._fields, "string")
_FIELD_TYPES |= {"page_id": "bigint", "http_head": "binary", "payload": "binary"}


def write_archives(records: DataFrame, output_dir: str) -> int:
    """Write the ``Record`` columns as WARC files in a new directory and return the record count.

    Null fields are omitted, and control characters in headers are percent-encoded. Each non-empty
    partition writes one file with a deterministic name, so a retried task overwrites its own file.
    """
    output_dir = create_output_folder(records.sparkSession, output_dir)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if (first_row := next(rows, None)) is None:
            return
        n_records = 0
        with create_file(
            f"{output_dir}/part-{TaskContext.get().partitionId():06}.warc.gz"
        ) as stream:
            for row in itertools.chain([first_row], rows):
                content = serialize_record(Record(*row))
                stream.write(zlib.compress(content, COMPRESSION_LEVEL, _GZIP_WBITS))
                n_records += 1
        yield (n_records,)

    typed_records = records.selectExpr(
        *(f"CAST({name} AS {dtype})" for name, dtype in _FIELD_TYPES.items())
    )
    return (
        map_partitions(typed_records, write_partition, "n bigint")
        .selectExpr("coalesce(sum(n), 0)")
        .first()[0]
    )


def read_archives(
    spark: SparkSession, input_dir: str, with_blocks: bool = True
) -> DataFrame:
    """Recursively read a directory's ``.warc`` and ``.warc.gz`` files into ``Record`` columns.

    Adds ``file``, ``payload_bytes`` and ``is_intact``, which is false if the block fails its SHA-1
    digest check. With ``with_blocks=False``, tasks emit headers but no content blocks. A truncated
    or malformed file yields the records parsed so far, followed by a ``damaged`` record.
    """

    def read_partition(files: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in files:
            with open_file(path) as stream:
                for record, is_intact in parse_records(
                    _open_decompressed(stream, path)
                ):
                    output_record = (
                        record
                        if with_blocks
                        else record._replace(http_head=None, payload=None)
                    )
                    yield *output_record, path, len(record.payload or b""), is_intact

    reader = spark.read.options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    columns = _FIELD_TYPES | {
        "file": "string",
        "payload_bytes": "bigint",
        "is_intact": "boolean",
    }
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    return map_partitions(
        reader.load(input_dir, "binaryFile").select("path"), read_partition, schema
    )


def serialize_record(record: Record) -> bytes:
    """Serialize a record to WARC bytes, recomputing its content length and block digest."""
    block = (record.http_head or b"") + (record.payload or b"")
    fields = {header: getattr(record, name) for name, header in HEADERS.items()}
    fields |= {
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = (
        f"{header}: {_CONTROL_CHARACTERS.sub(lambda match: quote(match[0]), str(value))}\r\n"
        for header, value in fields.items()
        if value is not None
    )
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + _RECORD_END


def parse_records(stream: BinaryIO) -> Iterator[tuple[Record, bool]]:
    """Yield ``(record, is_intact)`` for each record in an uncompressed archive."""
    try:
        while line := stream.readline(READ_BYTES):
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif line.strip():
                raise ValueError("no record starts here")
    except (ValueError, EOFError, zlib.error, gzip.BadGzipFile):
        yield Record(record_type="damaged"), False


def _parse_record(stream: BinaryIO) -> tuple[Record, bool]:
    headers = _parse_headers(stream)
    block = _read_exactly(stream, int(headers.get("content-length", "")))
    fields = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
    has_page_id = re.fullmatch(r"-?\d{1,19}", fields["page_id"] or "")
    fields["page_id"] = int(fields["page_id"]) if has_page_id else None
    head_length = 0
    if (fields["content_type"] or "").startswith("application/http"):
        blank_line = _END_OF_HEAD.search(block)
        head_length = blank_line.end() if blank_line else len(block)
    expected_digest = headers.get("warc-block-digest", "")
    is_intact = not re.fullmatch(
        "sha1:[A-Z2-7]{32}", expected_digest
    ) or expected_digest == _labelled_digest(block)
    return (
        Record(**fields, http_head=block[:head_length], payload=block[head_length:]),
        is_intact,
    )


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the blank line, lowercasing names and unfolding continuation lines."""
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            raw_name, value = line.split(":", 1)
            headers[name := raw_name.strip().lower()] = value.strip(" \t")
    return headers


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length hits EOF instead of over-allocating."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise EOFError("the block does not have its stated length")
    return b"".join(chunks)


def _open_decompressed(stream: BinaryIO, path: str) -> BinaryIO:
    return (
        gzip.GzipFile(fileobj=stream)
        if path.endswith(".gz")
        else io.BufferedReader(stream)
    )


def _labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()
