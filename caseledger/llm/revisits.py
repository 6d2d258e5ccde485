"""Deduplicate web archives by storing each payload once and writing revisit records for the rest.

A *capture* is a row with ``page_id``, ``url``, ``date``, ``http_head`` and ``payload``. The capture
that keeps the payload is chosen from the headers alone, grouped by payload digest.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from caseledger.functions.sql import let, literal
from caseledger.llm.corpus import filter_by_keys, deduplicate_kept_rows, read_corpus
from caseledger.llm.warc import read_archives, write_archives
from caseledger.operators.frames import aggregate, with_columns, union_by_name
from caseledger.operators.lookups import lookup
from caseledger.workspace import materialize, new_temp_path

# WARC profile URI for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)

CAPTURE_COLUMNS = ("page_id", "url", "date", "http_head", "payload")

# Sort key that identifies a response. Revisits resolve to the highest one with their digest.
_RANK = "struct(page_id, date, record_id, payload_digest)"

# The base 32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_NUMBER_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def pages_to_captures(
    pages: DataFrame, fetched_at: datetime = UNKNOWN_DATE
) -> DataFrame:
    """Convert (``page_id``, ``url``, ``html``) rows to HTTP 200 captures, ignoring other columns.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``.
    """
    header_prefix = literal(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return pages.selectExpr(
        "CAST(page_id AS bigint)",
        f"make_valid_utf8(coalesce(url, {literal(UNKNOWN_URL)})) AS url",
        f"'{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}' AS date",
        rf"binary(concat({header_prefix}, octet_length(coalesce(html, '')), '\r\n\r\n')) AS http_head",
        "binary(coalesce(html, '')) AS payload",
    )


def deduplicate_captures(captures: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Deduplicate captures into records with new ids and digests, ready for ``write_archives``.

    Among identical payloads, the capture with the highest page id, then the latest date, becomes
    the response and the rest become revisits. Null ids rank lowest. Payloads smaller than
    ``min_payload_bytes`` are always responses. Exact duplicate captures produce a single record.
    """
    records = _to_response_records(captures)
    headers = materialize(with_columns(records, size="length(payload)").drop("payload"))
    duplicate_digests = aggregate(
        headers.filter(f"size >= {min_payload_bytes}"),
        ["payload_digest"],
        original="max(struct(page_id, date, record_id, url))",
        n_captures="count(*)",
    ).filter("n_captures > 1")
    joined = lookup(
        headers,
        materialize(duplicate_digests),
        ["payload_digest"],
        spread_by="record_id",
    )
    flagged = with_columns(
        joined, kept="original IS NULL OR original.record_id = record_id"
    )
    revisits = with_columns(
        flagged.filter("NOT kept").distinct(),
        record_type="'revisit'",
        profile=literal(IDENTICAL_PAYLOAD),
        refers_to="original.record_id",
        refers_to_url="original.url",
        refers_to_date="original.date",
    ).drop("size", "original", "n_captures", "kept")
    return union_by_name(
        [deduplicate_kept_rows(records, flagged, "record_id"), revisits]
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the response and revisit records, with each revisit resolved to its ``original``.

    ``original`` holds the ``record_id`` and ``page_id`` of the response with the same digest, using
    the highest id if several match. The revisit gets that response's ``payload`` and
    ``payload_bytes``. All three columns are null if no response matches. Responses keep their own
    payload and have a null ``original``.
    """
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload", "payload_bytes"
    )
    revisited = filter_by_keys(
        with_columns(responses, rank=_RANK), _get_revisit_target_ranks(records), "semi"
    )
    source_expr = (
        "struct(struct(record_id, page_id) AS original, payload_bytes, payload)"
    )
    sources = aggregate(revisited, ["payload_digest"], source=f"max({source_expr})")
    resolved = lookup(revisits, sources, ["payload_digest"], spread_by="record_id")
    return union_by_name([responses, resolved.select(*revisits.columns, "source.*")])


def rewrite_archives(
    spark: SparkSession, input_dir: str, output: str, min_payload_bytes: int = 0
) -> int:
    """Deduplicate existing archives into a new directory and return the number of records written.

    Revisits are resolved first, so they are repointed if their payload moves to another capture.
    Unresolved revisits are copied unchanged. Request and metadata records are dropped.
    Corrupt input raises an error, since rewriting it would hide the corruption.
    """
    captures = resolve_revisits(_require_intact(read_archives(spark, input_dir)))
    deduplicated = deduplicate_captures(
        captures.filter("payload IS NOT NULL"), min_payload_bytes
    )
    return write_archives(
        union_by_name([deduplicated, captures.filter("payload IS NULL")]), output
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages as deduplicated archives, then read them back to build a per-page report."""
    output = output or new_temp_path(spark, "archives")
    write_archives(
        deduplicate_captures(pages_to_captures(read_corpus(spark, data_dir, "pages"))),
        output,
    )
    headers = _require_intact(read_archives(spark, output, with_blocks=False))
    return resolve_revisits(headers).selectExpr(
        "page_id",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def _get_revisit_target_ranks(records: DataFrame) -> DataFrame:
    """Return the ``rank`` of each response that a revisit resolves to, using only the headers.

    Partial aggregation before the shuffle handles skew, even if most responses share one payload.
    """
    digests = aggregate(
        records,
        ["payload_digest"],
        rank=f"max(IF(record_type = 'response', {_RANK}, NULL))",
        is_revisited="bool_or(record_type = 'revisit')",
    )
    return materialize(
        digests.filter("is_revisited AND rank IS NOT NULL").select("rank")
    )


def _require_intact(records: DataFrame) -> DataFrame:
    """Materialize and return the records, raising ``ValueError`` if any are corrupt."""
    records = materialize(records)
    if corrupt_record := records.filter("NOT is_intact").select("file").first():
        raise ValueError(f"{corrupt_record.file} is damaged")
    return records


def _to_response_records(captures: DataFrame) -> DataFrame:
    """Convert captures to response records with deterministic, content-derived UUIDv8 ids."""
    filled = with_columns(
        captures.select(*CAPTURE_COLUMNS), payload="coalesce(payload, X'')"
    )
    with_digest = with_columns(
        filled, payload_digest=f"concat('sha1:', {_hex_to_base32('sha1(payload)')})"
    )
    content_hash = (
        "sha2(to_json(struct(page_id, url, date, http_head, payload_digest)), 256)"
    )
    pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    uuid_template = "<urn:uuid:$1-$2-8$3-8$4-$5>"
    return with_columns(
        with_digest,
        record_type="'response'",
        record_id=f"regexp_replace({content_hash}, '{pattern}', '{uuid_template}')",
        content_type=literal(HTTP_RESPONSE),
    )


def _hex_to_base32(hex_expr: str) -> str:
    """Build a SQL expression converting 40 hex digits to Base32, 8 characters per 10 digits."""
    parts = (
        f"lpad(conv(substr(_hex, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 40, 10)
    )
    encoded = (
        f"translate(concat({', '.join(parts)}), '{_NUMBER_DIGITS}', '{_BASE32_DIGITS}')"
    )
    return let(encoded, _hex=hex_expr)
