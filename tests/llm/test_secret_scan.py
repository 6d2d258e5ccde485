"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseledger.llm import secret_scan
from caseledger.llm.secret_scan import BASE_KINDS, SecretScanner, window_entropies
from tests.llm.samples import to_sorted_tuples, documents, table

SCANNER = SecretScanner()
HIGH_ENTROPY_TOKEN = "q7Rz2VbX9kLm4TnW8yHc3JdF6sGp"
FRAGMENTS = [
    "token",
    "Api_KEY",
    "to\u212aen",
    "=",
    " : ",
    '"',
    " ",
    "AKIA",
    "é😀",
    "0a1b2c3d4e5f",
]
FRAGMENTS += ["ZZ99ZZ99", "x.y", HIGH_ENTROPY_TOKEN]


def find_base_spans(text: str) -> list[tuple]:
    keyword_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    patterns = [
        (keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("(AKIA[A-Z0-9]+)", 20),
        ("([0-9a-f]+)", 24),
    ]
    spans = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    )
    return [(BASE_KINDS[kind], start, end) for start, kind, end in spans]


@given(st.text("abcdef01", max_size=40), st.integers(1, 12))
def test_incremental_entropy_matches_per_window_computation(text, window_size):
    distributions = [
        [n / window_size for n in Counter(text[start : start + window_size]).values()]
        for start in range(len(text) - window_size + 1)
    ]
    expected = [
        -sum(p * math.log2(p) for p in distribution) for distribution in distributions
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8).map("".join))
def test_base_findings_match_reference_regexes(text):
    assert [
        f[:3] for f in SCANNER.scan(text) if f.kind in BASE_KINDS
    ] == find_base_spans(text)


@pytest.mark.parametrize(
    "alphabet",
    [
        "ABCDEF",
        string.ascii_uppercase,
        string.ascii_lowercase,
        string.ascii_letters + "+/",
    ],
)
def test_nearly_all_random_keys_are_fully_redacted(alphabet):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet + string.digits, k=40)) for _ in range(500)]
    assert sum(SCANNER.redact(f"é {key}.") == "é [SECRET]." for key in keys) >= 485


@pytest.mark.parametrize(
    "harmless",
    [
        "Donaudampfschifffahrtsgesellschaftskapitaen",
        "https://site.example/2024/Quick-Brown-Foxes_Jumping-Over/index",
        "AbstractSingletonProxyFactoryBean2024Impl",
        "3F2504E0-4f89-41D3-9a0C-b305E82C7d61",
        f'integrity="sha384-{HIGH_ENTROPY_TOKEN}"',
        f"data:image/png;base64,{HIGH_ENTROPY_TOKEN * 3}",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "A1b2" * 20,
    ],
)
def test_harmless_strings_are_not_flagged(harmless):
    assert SCANNER.scan(f"see {harmless} here") == []


def test_allow_list_suppresses_entropy_findings_but_not_base_findings():
    text = f"{HIGH_ENTROPY_TOKEN} token={HIGH_ENTROPY_TOKEN}"
    assert [finding.kind for finding in SCANNER.scan(text)] == [
        "entropy_base64",
        "assign",
    ]
    assert [
        finding.kind for finding in SecretScanner(allow_list=[".+"]).scan(text)
    ] == ["assign"]


def test_sliding_window_detects_key_inside_low_entropy_string():
    assert SCANNER.redact("x" * 300 + HIGH_ENTROPY_TOKEN + "x" * 300) == "[SECRET]"


def test_every_row_is_scanned(spark, rows):
    rows_with_secrets = [
        (doc_id, text and f"{text} passwd: hunter22") for doc_id, text in rows
    ]
    results = secret_scan.find_secrets(documents(spark, rows_with_secrets)).collect()
    spans = [
        (doc_id, [finding[:3] for finding in findings]) for doc_id, findings in results
    ]
    assert to_sorted_tuples(spans) == to_sorted_tuples(
        (doc_id, find_base_spans(text or "")) for doc_id, text in rows_with_secrets
    )


def test_redaction_changes_only_documents_with_secrets(spark, rows):
    input_df = documents(spark, rows)
    redacted_df = secret_scan.redact_secrets(input_df)
    assert redacted_df.columns == input_df.columns
    ids_with_secrets = {doc_id for doc_id, text in rows if find_base_spans(text or "")}
    clean_rows = [
        to_sorted_tuples(
            row for row in df.collect() if row.doc_id not in ids_with_secrets
        )
        for df in (redacted_df, input_df)
    ]
    assert clean_rows[0] == clean_rows[1]
    assert [find_base_spans(row.text or "") for row in redacted_df.collect()] == [
        []
    ] * len(rows)


def test_redaction_merges_overlapping_findings_and_updates_n_chars(spark):
    text = f'😀 token = "{"0a1b2c" * 5}" and AKIA{"Z9" * 8}.'
    schema = "doc_id int, text string, n_chars int"
    input_df = table(spark, [(1, text, 0), (2, "clean", None)], schema)
    redacted_text = '😀 token = "[SECRET]" and [SECRET].'
    expected = [(1, redacted_text, len(redacted_text)), (2, "clean", None)]
    assert to_sorted_tuples(secret_scan.redact_secrets(input_df).collect()) == expected


def test_report_contains_counts_and_digest_of_base_findings(
    spark, sample_dir, sample_rows
):
    expected = []
    for doc_id, text in sample_rows:
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in find_base_spans(text)
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (doc_id, *map(serialized_spans.count, BASE_KINDS), digest, serialized_spans)
        )
    assert to_sorted_tuples(
        secret_scan.secret_findings(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)
