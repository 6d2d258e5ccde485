"""Tests for closed syncmer selection and position-aware fingerprint matching."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from caseledger.llm.syncmers import (
    Match,
    Syncmers,
    compare_texts,
    match,
    substring_hashes,
    with_fingerprints,
    with_matches,
)
from tests.llm.samples import to_sorted_tuples, documents, generate_prose

TEXT_STRATEGY = st.text(st.sampled_from("ab é😀"), min_size=16, max_size=80)
SMALL_SYNCMERS = Syncmers(k=9, s=2)
fingerprint = Syncmers().fingerprint


def is_closed_syncmer(kmer: str) -> bool:
    hashes = substring_hashes(
        np.array(list(map(ord, kmer)), np.uint32), SMALL_SYNCMERS.s
    )
    return hashes.min() in (hashes[0], hashes[-1])


@given(TEXT_STRATEGY)
def test_anchors_match_closed_syncmer_definition(text):
    starts = range(len(text) - SMALL_SYNCMERS.k + 1)
    expected = [n for n in starts if is_closed_syncmer(text[n : n + SMALL_SYNCMERS.k])]
    assert SMALL_SYNCMERS.anchors(text)[0].tolist() == expected
    assert np.diff([0, *expected]).max() <= SMALL_SYNCMERS.k - SMALL_SYNCMERS.s


@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_anchors_are_context_independent(prefix, passage, suffix):
    positions, hashes = SMALL_SYNCMERS.anchors(passage)
    full_text_anchors = set(
        zip(*SMALL_SYNCMERS.anchors(prefix + passage + suffix), strict=True)
    )
    assert set(zip(positions + len(prefix), hashes, strict=True)) <= full_text_anchors


def test_match_locates_shifted_passage():
    passage = generate_prose(200, seed=0)
    short_prefix = generate_prose(30, seed=1)
    long_prefix = generate_prose(100, seed=2)
    result = match(
        fingerprint(short_prefix + passage),
        fingerprint(long_prefix + passage + generate_prose(50, seed=3)),
    )
    assert result.shift == len(long_prefix) - len(short_prefix)
    assert result.n_aligned == result.n_shared
    assert result.first_anchor == pytest.approx(len(short_prefix), abs=24)
    assert result.last_anchor == pytest.approx(len(short_prefix + passage), abs=48)
    assert result.likeness == pytest.approx(200 / 380, abs=0.08)


def test_match_counts_repeats_and_requires_equality_for_short_texts():
    assert match(fingerprint("a" * 123), fingerprint("a" * 223)).likeness == 0.5
    assert match(fingerprint("short"), fingerprint("short")) == Match(
        1.0, 1, 1, 0, 0, 0
    )
    assert match(fingerprint("short"), fingerprint("shirt")) == Match(0.0, 0)
    assert match(fingerprint(""), fingerprint("short")) == Match(0.0, 0)
    assert match(fingerprint(""), fingerprint("")) == Match(1.0, 0)


def test_every_row_is_fingerprinted_and_matches_itself(spark, rows):
    fingerprints_df = with_fingerprints(documents(spark, rows), digest="text")
    fingerprints_df = fingerprints_df.selectExpr("*", "string(NULL) AS none")
    matches_df = with_matches(
        fingerprints_df, own=("digest", "digest"), row=("digest", "none")
    )
    actual = matches_df.select(
        "doc_id", "digest", "own.likeness", "row.likeness"
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, fingerprint(text or ""), 1.0, float(not text)) for doc_id, text in rows
    )


def test_compare_texts_returns_matches_and_preserves_other_columns(spark, rows):
    input_df = documents(spark, rows).selectExpr("*", "substr(text, 30) AS shortened")
    expected = []
    for row in input_df.collect():
        fingerprints = [fingerprint(row.text or ""), fingerprint(row.shortened or "")]
        expected.append(
            (row.doc_id, *row[2:-1], fingerprints, tuple(match(*fingerprints)))
        )
    actual = compare_texts(input_df, ["text", "shortened"]).collect()
    assert to_sorted_tuples(
        (*row[:-1], tuple(row.matches[0])) for row in actual
    ) == to_sorted_tuples(expected)
