"""Tests for deduplicated WARC archives: format, round trips and corrupt input. Pages are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib

import pyarrow.parquet as pq
import pytest

from caseledger.llm import revisits, warc
from tests.llm.samples import to_sorted_tuples, table, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def archive_pages(spark, pages, archive_dir, **options) -> int:
    captures = revisits.pages_to_captures(
        with_conflicting_columns(table(spark, pages, PAGE_SCHEMA))
    )
    return warc.write_archives(
        revisits.deduplicate_captures(captures, **options), str(archive_dir)
    )


def read_fetches(spark, archive_dir) -> list[tuple]:
    resolved = revisits.resolve_revisits(warc.read_archives(spark, str(archive_dir)))
    columns = (
        "page_id",
        "record_type",
        "original.page_id",
        "string(payload)",
        "payload_digest",
    )
    return to_sorted_tuples(resolved.selectExpr(*columns).collect())


def expected_fetches(pages) -> list[tuple]:
    sorted_pages = sorted(pages, key=lambda page: (page[0] is not None, page[0]))
    original_ids = {html or "": page_id for page_id, _, html in sorted_pages}
    return to_sorted_tuples(
        (
            n,
            *(
                ("response", None)
                if original_ids[html] == n
                else ("revisit", original_ids[html])
            ),
            html,
            sha1,
        )
        for n, html, sha1 in {
            (n, html or "", f"sha1:{digest(html)}") for n, _, html in pages
        }
    )


def test_round_trip_preserves_pages_and_payloads(spark, rows, tmp_path):
    pages = [(n, f"http://site.example/{n}" if n else None, text) for n, text in rows]
    assert archive_pages(spark, pages, tmp_path) == len(set(pages))
    assert read_fetches(spark, tmp_path) == expected_fetches(pages)


def test_heavily_duplicated_payload_is_stored_once(spark, without_broadcasts, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n<p>shared</p>"
    url = "http://a.example/\r\nWARC-Type: x"
    pages = [(n, url, warc_like_html if n % 3 else str(n)) for n in range(90)]
    archive_pages(spark, pages, tmp_path)
    assert read_fetches(spark, tmp_path) == expected_fetches(pages)
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert content.count(b"<p>shared</p>") == 1


def test_revisit_references_original_and_is_separate_gzip_member(spark, tmp_path):
    archive_pages(
        spark, [(1, "http://a.example/", "é"), (2, "http://b.example/", "é")], tmp_path
    )
    members = []
    for remaining in (path.read_bytes() for path in tmp_path.iterdir()):
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining).decode())
            remaining = decompressor.unused_data
    response, revisit = sorted(members)
    record_id = response.split("WARC-Record-ID: ")[1].split()[0]
    assert response.startswith("WARC/1.1\r\nWARC-Type: response\r\n")
    assert response.endswith("Content-Length: 2\r\n\r\né\r\n\r\n")
    assert revisit.endswith("Content-Length: 2\r\n\r\n\r\n\r\n")
    assert (
        f"WARC-Refers-To: {record_id}\r\nWARC-Refers-To-Target-URI: http://b.example/"
        in revisit
    )
    assert f"WARC-Payload-Digest: sha1:{digest('é')}\r\nWARC-Profile: " in revisit


def test_url_longer_than_read_buffer_round_trips(spark, tmp_path):
    url = "data:," + "x" * (2 * warc.READ_BYTES)
    archive_pages(spark, [(1, url, "a")], tmp_path)
    assert [
        record.url for record in warc.read_archives(spark, str(tmp_path)).collect()
    ] == [url]


def test_payloads_below_min_size_are_not_deduplicated(spark, tmp_path):
    archive_pages(
        spark,
        [(n, None, "x" * (1 + n // 2)) for n in range(4)],
        tmp_path,
        min_payload_bytes=2,
    )
    record_types = [fetch[1] for fetch in read_fetches(spark, tmp_path)]
    assert record_types == ["response", "response", "revisit", "response"]


def test_rewriting_two_crawls_points_revisits_to_new_original(spark, tmp_path):
    old_pages = [(1, None, "a"), (2, None, "a"), (3, None, "b")]
    new_pages = [(4, None, "a")]
    archive_pages(spark, old_pages, tmp_path / "crawls/older")
    archive_pages(spark, new_pages, tmp_path / "crawls/newer")
    orphan = warc.Record("revisit", "<urn:x:1>", payload_digest="sha1:GONE", page_id=5)
    (tmp_path / "crawls/plain.warc").write_bytes(warc.serialize_record(orphan))
    assert (
        revisits.rewrite_archives(
            spark, str(tmp_path / "crawls"), str(tmp_path / "all")
        )
        == 5
    )
    unresolved = (5, "revisit", None, None, "sha1:GONE")
    assert read_fetches(spark, tmp_path / "all") == [
        *expected_fetches(old_pages + new_pages),
        unresolved,
    ]


def test_revisits_resolve_to_matching_response_with_highest_page_id(
    spark, without_broadcasts
):
    def make_record(kind, page_id, checksum, payload=None):
        return (
            kind,
            page_id and f"id-{page_id}",
            page_id,
            None,
            checksum,
            payload,
            len(payload or ""),
        )

    responses = [
        make_record("response", n, "common", b"same") for n in [*range(1, 300), 299]
    ]
    responses += [
        make_record("response", None, "nameless", b"x"),
        make_record("response", 400, None, b"y"),
    ]
    digests = ["common", "common", "nameless", "absent", None]
    revisit_rows = [
        make_record("revisit", 500 + n, checksum) for n, checksum in enumerate(digests)
    ]
    schema = (
        "record_type string, record_id string, page_id bigint, date string, "
        "payload_digest string, payload binary, payload_bytes bigint"
    )
    resolved = revisits.resolve_revisits(
        table(spark, responses + revisit_rows, schema)
    ).collect()
    assert len(resolved) == len(responses) + len(revisit_rows)
    assert {
        r.page_id: (r.original, r.payload)
        for r in resolved
        if r.record_type == "revisit"
    } == {
        500: (("id-299", 299), b"same"),
        501: (("id-299", 299), b"same"),
        502: ((None, None), b"x"),
        503: (None, None),
        504: (None, None),
    }


def test_corrupt_records_are_flagged_and_fail_rewrite(spark, tmp_path):
    # These archives are corrupted on purpose.
    serialized = warc.serialize_record(warc.Record("resource", payload=b"content"))
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(serialized) + gzip.compress(serialized)[:-30]
    )
    (tmp_path / "changed.warc").write_bytes(
        serialized.replace(b"content", b"CONTENT") + b"junk"
    )
    records = warc.read_archives(spark, str(tmp_path)).select(
        "record_type", "is_intact"
    )
    expected = [
        ("damaged", False),
        ("damaged", False),
        ("resource", False),
        ("resource", True),
    ]
    assert to_sorted_tuples(records.collect()) == expected
    with pytest.raises(ValueError, match="is damaged"):
        revisits.rewrite_archives(spark, str(tmp_path), str(tmp_path / "out"))


def test_parses_folded_and_mixed_case_headers():
    content = (
        b"WARC/1.0\nwarc-type:metadata\nWARC-Date: a\n\tb\ncontent-length: 2\n\nhi\n\n"
    )
    expected = warc.Record("metadata", date="a b", http_head=b"", payload=b"hi")
    assert list(warc.parse_records(io.BytesIO(content))) == [(expected, True)]


def test_report_includes_every_sample_page(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    report = revisits.archived_pages(spark, sample_dir)
    expected = [
        (p["page_id"], len(p["html"].encode()), digest(p["html"])) for p in pages
    ]
    assert to_sorted_tuples(row[:3] for row in report.collect()) == to_sorted_tuples(
        expected
    )
