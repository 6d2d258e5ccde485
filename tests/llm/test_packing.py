"""Tests for cutting-stock planning and round-tripping token IDs through packed sequences."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseledger.llm import cutting_stock
from caseledger.llm.packing import (
    assemble_sequences,
    load_byte_level_encoder,
    pack_documents,
    sequence_layout,
)
from tests.llm.samples import to_sorted_tuples, documents, needs_vocabularies
from tests.llm.test_token_files import expected_pieces
from tests.llm.test_tokens import encode_with_reference

pytestmark = needs_vocabularies


def count_bins(plan: cutting_stock.Plan) -> int:
    return sum(n for _, n in plan)


def test_plan_bins_finds_optimal_packing_that_greedy_misses():
    # The classic worst case for first-fit decreasing, which uses 11 bins for every 9 in the optimum.
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12, 6, 6, 6]) * 10**9
    assert count_bins(cutting_stock.plan_bins_greedy(sizes, demand, 100)) == 11 * 10**9
    assert count_bins(cutting_stock.plan_bins(sizes, demand, 100)) == 9 * 10**9


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**10), min_size=1))
def test_plan_bins_satisfies_demand_exactly(histogram):
    sizes, demand = map(np.array, zip(*sorted(histogram.items()), strict=True))
    plan = cutting_stock.plan_bins(sizes, demand, 64)
    assert all(0 < pattern @ sizes <= 64 and n > 0 for pattern, n in plan)
    assert (sum(pattern * n for pattern, n in plan) == demand).all()
    n_greedy_bins = count_bins(cutting_stock.plan_bins_greedy(sizes, demand, 64))
    assert count_bins(plan) <= n_greedy_bins * (1 + cutting_stock.TOLERANCE) + len(
        sizes
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(2, 20), st.integers(-3, 30), min_size=1, max_size=4))
def test_knapsack_finds_highest_value_pattern(price_by_size):
    sizes, prices = map(np.array, zip(*sorted(price_by_size.items()), strict=True))
    candidates = np.array(
        list(itertools.product(*(range(20 // size + 1) for size in sizes)))
    )
    candidates = candidates[candidates @ sizes <= 20]
    for item, pattern in enumerate(
        cutting_stock.find_best_patterns(sizes, prices / 1, 20)
    ):
        assert pattern[item] > 0 and pattern @ sizes <= 20
        assert pattern @ prices == (candidates[candidates[:, item] > 0] @ prices).max()


def test_frequent_lengths_get_dedicated_size_classes():
    lengths = np.array([1, 2, 3, 50, 51, 90])
    counts = np.array([900, 1, 1, 900, 1, 1])
    assert cutting_stock.choose_size_classes(lengths, counts, 3).tolist() == [1, 50, 90]


def test_token_ids_round_trip_through_packed_sequences(spark, rows):
    packed_df = pack_documents(documents(spark, rows), load_byte_level_encoder())
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual_pieces, token_counts = Counter(), Counter()
    for piece in packed_df.orderBy("offset").collect():
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
        ids = np.frombuffer(
            sequences[piece.sequence_id].ids, "<u4", piece.length, 4 * piece.offset
        )
        assert zlib.crc32(ids) == piece.ids_crc32
        actual_pieces[piece.doc_id, piece.start, tuple(ids.tolist())] += 1
    assert actual_pieces == expected_pieces(rows, 2048)
    for sequence_id, sequence in sequences.items():
        padding = np.frombuffer(sequence.ids, "<u4")[token_counts[sequence_id] :]
        assert token_counts[sequence_id] + len(padding) == 2048 and (padding == 7).all()


def test_sample_corpus_padding_is_below_one_percent(spark, sample_dir):
    utilization_expr = "sum(length) / (2048 * count(DISTINCT sequence_id))"
    assert (
        sequence_layout(spark, sample_dir).selectExpr(utilization_expr).first()[0]
        > 0.99
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, as_if_large):
    input_df = documents(spark, [(n, " a" * (2 if n % 4 else 6)) for n in range(400)])
    baseline, repartitioned = (
        pack_documents(df, load_byte_level_encoder(), 16).collect()
        for df in (input_df, input_df.repartition(7, "doc_id"))
    )
    assert (
        to_sorted_tuples(baseline) == to_sorted_tuples(repartitioned)
        and len(baseline) == 400
    )
    assert {piece.sequence_id for piece in baseline} == set(range(100))


@pytest.mark.parametrize("n_words", [32, 49, 64 + 39])
def test_pieces_too_long_to_share_a_sequence_are_split_losslessly(spark, n_words):
    rows = [(n, "".join(f" {n + word}" for word in range(n_words))) for n in range(64)]
    packed_df = pack_documents(documents(spark, rows), load_byte_level_encoder(), 64)
    ids_by_doc = {doc_id: [] for doc_id, _ in rows}
    for piece in packed_df.orderBy("start").collect():
        assert (
            piece.start == len(ids_by_doc[piece.doc_id])
            and piece.offset + piece.length <= 64
        )
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == {doc_id: encode_with_reference(text) for doc_id, text in rows}
    assert packed_df.select("sequence_id").distinct().count() <= n_words + 3
