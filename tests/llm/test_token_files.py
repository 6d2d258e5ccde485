"""Tests for best-fit bin packing and round-tripping token IDs through matrix files."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from caseledger.llm.best_fit import best_fit_decreasing
from caseledger.llm.token_files import (
    MatrixFormat,
    read_token_files,
    token_matrices,
    write_token_files,
)
from caseledger.llm.tokens import DocumentEncoder, get_vocabulary_path
from tests.llm.samples import documents, needs_vocabularies, generate_prose
from tests.llm.test_tokens import BYTE_LEVEL_VOCABULARY, encode_with_reference

pytestmark = needs_vocabularies

SHORT_SEQUENCE_FORMAT = MatrixFormat(sequence_length=512, pad_id=7, block_tokens=50_000)


def expected_pieces(rows: list[tuple], sequence_length: int) -> Counter:
    encoded = [(doc_id, encode_with_reference(text)) for doc_id, text in rows]
    return Counter(
        (doc_id, start, tuple(ids[start : start + sequence_length]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), sequence_length)
    )


def write(spark, rows, output_dir, matrix_format=SHORT_SEQUENCE_FORMAT) -> None:
    encoder = DocumentEncoder(get_vocabulary_path(BYTE_LEVEL_VOCABULARY), end_id=1)
    write_token_files(documents(spark, rows), encoder, str(output_dir), matrix_format)


@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in loads if load + size <= capacity]:
            loads[loads.index(max(candidate_loads))] += size
        else:
            loads.append(size)
    bins = best_fit_decreasing(sizes, capacity)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert sorted(sum(sizes[item] for item in items) for items in bins) == sorted(loads)


def test_token_ids_round_trip_and_position_ids_reset_per_piece(spark, rows, tmp_path):
    write(spark, rows, tmp_path / "with space")
    actual_pieces = Counter()
    for sequence in read_token_files(spark, str(tmp_path / "with space")).collect():
        ids = np.frombuffer(sequence.input_ids, "<u2").tolist()
        positions = np.frombuffer(sequence.position_ids, "<u2").tolist()
        bounds = sequence.cu_seqlens
        assert (bounds[0], bounds[-1]) == (0, sequence.n_tokens)
        assert ids[bounds[-1] :] == [7] * (512 - bounds[-1])
        for n, (doc_id, start) in enumerate(zip(sequence.doc_ids, sequence.doc_starts)):
            assert positions[bounds[n] : bounds[n + 1]] == list(
                range(bounds[n + 1] - bounds[n])
            )
            actual_pieces[doc_id, start, tuple(ids[bounds[n] : bounds[n + 1]])] += 1
    assert actual_pieces == expected_pieces(rows, 512)


def test_matrices_can_be_memory_mapped_and_have_little_padding(
    spark, sample_dir, tmp_path
):
    sequences_df = token_matrices(spark, sample_dir, output=str(tmp_path))
    n_sequences, n_tokens = sequences_df.selectExpr("count(*)", "sum(n_tokens)").first()
    matrix = np.concatenate(
        [np.load(path, mmap_mode="r") for path in tmp_path.glob("*.ids.npy")]
    )
    assert (matrix.shape, matrix.dtype) == ((n_sequences, 2048), np.uint16)
    assert n_tokens / matrix.size > 0.99


def test_ids_beyond_16_bits_widen_matrix_dtype(spark, tmp_path):
    write(spark, [(1, "a")], tmp_path, MatrixFormat(sequence_length=3, pad_id=70_000))
    assert np.load(next(tmp_path.glob("*.ids.npy"))).tolist() == [
        [*encode_with_reference("a"), 70_000]
    ]


def test_orphaned_blocks_are_ignored_and_modified_blocks_are_rejected(spark, tmp_path):
    write(spark, [(1, generate_prose(20, seed=0))], tmp_path)
    (path,) = tmp_path.glob("*.ids.npy")
    np.save(tmp_path / "block-of-a-lost-task.ids.npy", np.load(path))
    assert read_token_files(spark, str(tmp_path)).count() == 1

    np.save(path, np.load(path) + 1)
    with pytest.raises(Exception, match="has changed"):
        read_token_files(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write(spark, [], tmp_path)
