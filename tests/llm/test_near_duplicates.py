"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from caseledger.llm.minhash import MinHash
from caseledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from caseledger.llm.rare_shingles import group_by_rare_shingle
from tests.llm.samples import (
    make_edge_case_rows,
    to_sorted_tuples,
    documents,
    generate_prose,
    table,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(b" ".join(words[start : start + width]) for start in starts)


def brute_force_duplicate_groups(rows: list[tuple], width: int) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    parent = {doc_id: doc_id for doc_id, _ in rows}

    def find_root(doc_id):
        return doc_id if parent[doc_id] == doc_id else find_root(parent[doc_id])

    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if doc_id is not None and shingle_set
    ]
    for (id_a, a), (id_b, b) in itertools.combinations(candidates, 2):
        passes_length_filter = 100 * min(len(a), len(b)) >= 80 * max(len(a), len(b))
        if passes_length_filter and 180 * len(a & b) >= 80 * (len(a) + len(b)):
            low, high = sorted((find_root(id_a), find_root(id_b)))
            parent[high] = low
    return to_sorted_tuples(
        (doc_id, len(shingle_set), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingle_set in shingle_sets
    )


def test_duplicate_groups_match_brute_force(spark, rows):
    groups_df = find_near_duplicates(documents(spark, rows), MinHash(shingle_words=4))
    assert to_sorted_tuples(groups_df.collect()) == brute_force_duplicate_groups(
        rows, 4
    )


@pytest.mark.parametrize("open_blocks", [1, 100], ids=["broken up", "whole circles"])
def test_dense_clusters_chains_and_borderline_pairs_are_exact_with_small_blocks(
    spark, without_broadcasts, monkeypatch, open_blocks
):
    monkeypatch.setattr("caseledger.llm.near_duplicates.MAX_OPEN_BLOCKS", open_blocks)
    rng = random.Random(0)
    base_words = generate_prose(120, seed=0).split()
    chain_words = generate_prose(400, seed=1).split()

    def make_variant(n_edits: int) -> str:
        edit_positions = rng.sample(range(0, len(base_words), 9), n_edits)
        return " ".join(
            word + "x" * (position in edit_positions)
            for position, word in enumerate(base_words)
        )

    dense_cluster = [make_variant(rng.randint(0, 7)) for _ in range(150)]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    shared_prefix_texts = [
        generate_prose(60, seed=2) + " " + generate_prose(20, seed)
        for seed in range(10, 50)
    ]
    # Pair 100-shingle texts with prefixes of 80 and 79 shingles: at and just below the threshold.
    borderline = [
        " ".join(generate_prose(104, prefix_length).split()[:n])
        for prefix_length in (84, 83)
        for n in (104, prefix_length)
    ]
    case_variants = ["Few WORDS É", "few\twords É", "few words é"]
    texts = (
        dense_cluster
        + chain
        + shared_prefix_texts
        + borderline
        + case_variants
        + [generate_prose(30, seed=5)] * 100
    )
    rng.shuffle(texts)
    rows = [*enumerate(texts), (0, chain[0])]

    groups_df = find_near_duplicates(documents(spark, rows), block_documents=16)
    assert to_sorted_tuples(groups_df.collect()) == brute_force_duplicate_groups(
        rows, 5
    )


def test_rare_shingle_candidates_include_all_similar_pairs_and_no_template_pages(spark):
    rng = random.Random(0)
    template = [f"t{n}" for n in range(30)]
    word_sets = [
        set(rng.sample("abcdefghijkl", rng.randint(1, 12))) for _ in range(150)
    ]
    word_sets += [{*template, *(f"{page}-{n}" for n in range(4))} for page in range(50)]
    rows = [(n, " ".join(words).encode()) for n, words in enumerate(word_sets)]
    groups_df = group_by_rare_shingle(
        table(spark, rows, "doc_id bigint, text binary"), MinHash(1)
    )
    candidate_pairs = {
        frozenset((a.doc_id, b.doc_id))
        for a, b in itertools.combinations(groups_df.collect(), 2)
        if a.centre == b.centre and (a.side is None or a.side != b.side)
    }
    all_pairs = itertools.combinations(enumerate(word_sets), 2)
    similar_pairs = {
        frozenset((m, n))
        for (m, a), (n, b) in all_pairs
        if 100 * len(a & b) >= 80 * len(a | b)
    }
    assert len(similar_pairs) > 100 and similar_pairs <= candidate_pairs
    assert max(map(max, candidate_pairs)) < 150


def test_drop_near_duplicates_keeps_one_complete_row_per_group(spark):
    input_df = documents(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(input_df)
    expected_by_id = {row.doc_id: row for row in input_df.collect() if row.doc_id != 8}
    assert deduplicated_df.columns == input_df.columns
    assert to_sorted_tuples(deduplicated_df.collect()) == to_sorted_tuples(
        expected_by_id.values()
    )


def test_minhash_values_collide_independently_at_jaccard_rate():
    minhash = MinHash(shingle_words=1)
    signature_match_rates = []
    band_match_rates = []
    for seed in range(300):
        words = [f"{seed}-{n}".encode() for n in range(100)]
        a, b = (
            minhash.minima(minhash.shingles(b" ".join(w)))
            for w in (words[:90], words[10:])
        )
        signature_match_rates.append(np.mean(a == b))
        band_match_rates.append(np.mean(minhash.buckets(a) == minhash.buckets(b)))
    assert np.mean(signature_match_rates) == pytest.approx(0.8, abs=0.01)
    assert np.std(signature_match_rates) == pytest.approx(
        (0.8 * 0.2 / 200) ** 0.5, rel=0.15
    )
    assert np.mean(band_match_rates) == pytest.approx(0.8**5, abs=0.02)
