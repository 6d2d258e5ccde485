"""Token ids stored as packed NumPy matrices that a training job can memory-map.

Each task tokenizes its documents, applies best-fit packing one block at a time and writes the
blocks, so token ids are never shuffled. For each block listed in ``manifest/``, the folder has:

- ``<block>.ids.npy``: one sequence per row, as 16-bit ids if the vocabulary allows, else 32-bit.
- ``<block>.segments.npz``: the ``position_ids`` matrix, which resets to 0 at each segment and is 0
  in the padding, plus the per-segment arrays ``doc_ids``, ``has_id``, ``doc_starts`` and ``ends``
  (cumulative lengths). Row ``r`` contains segments ``row_starts[r]:row_starts[r + 1]``.

Spark commits the manifest last. Block names include a content hash, so a retried task either
overwrites its own files or leaves unlisted orphan files. It never modifies another task's output.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64, xxh3_64_hexdigest

from caseledger.filesystem import FileSystem
from caseledger.llm.best_fit import best_fit_decreasing
from caseledger.llm.corpus import read_corpus, select_texts
from caseledger.llm.task_files import create_output_folder, create_file, open_file
from caseledger.llm.tasks import chunk_by_size, map_partitions
from caseledger.llm.tokens import (
    SEQUENCE_LENGTH,
    DocumentEncoder,
    Piece,
    get_vocabulary_path,
)
from caseledger.session import get_shuffle_partitions
from caseledger.workspace import new_temp_path

END_OF_TEXT_ID = 50256

MANIFEST_SCHEMA = "block string, n_sequences bigint, n_segments bigint, n_tokens bigint, checksum string"
SEQUENCE_SCHEMA = (
    "block string, row int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_starts array<bigint>"
)


@dataclass(frozen=True)
class MatrixFormat:
    """Matrix width and padding settings. ``block_tokens`` bounds the tokens buffered per task."""

    sequence_length: int = SEQUENCE_LENGTH
    pad_id: int = 0
    block_tokens: int = 4 << 20


def write_token_files(
    documents_df: DataFrame,
    encoder: DocumentEncoder,
    folder: str,
    fmt: MatrixFormat = MatrixFormat(),
) -> None:
    """Tokenize and pack all documents into a new folder. Empty input produces an empty manifest.

    Documents are split only if they exceed the sequence length, and are never truncated. Null or
    empty text encodes to just the end token. Rows with null or duplicate ids are packed as usual.
    """
    folder = create_output_folder(documents_df.sparkSession, folder)
    broadcast_encoder = documents_df.sparkSession.sparkContext.broadcast(encoder)
    id_dtype = _unsigned_dtype(max(encoder.largest_id, fmt.pad_id))

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        pieces = broadcast_encoder.value.pieces(rows, fmt.sequence_length)
        for block_idx, block in enumerate(
            chunk_by_size(pieces, lambda p: len(p.ids), fmt.block_tokens)
        ):
            prefix = f"block-{TaskContext.get().partitionId():06}-{block_idx:04}"
            yield _write_block(folder, prefix, *_pack_block(block, fmt, id_dtype))

    map_partitions(
        select_texts(documents_df), write_partition, MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per sequence, with its matrix rows as bytes. Fail on a checksum mismatch.

    Segment ``i`` spans ``cu_seqlens[i]:cu_seqlens[i + 1]`` and contains the token ids of document
    ``doc_ids[i]`` starting at offset ``doc_starts[i]``.
    """
    folder = FileSystem(spark, folder).qualified(folder)

    def read_partition(blocks: Iterator[tuple]) -> Iterator[tuple]:
        for block, checksum in blocks:
            yield from _read_block(folder, block, checksum)

    manifest_df = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .select("block", "checksum")
    )
    return map_partitions(
        manifest_df.repartition(get_shuffle_partitions(spark)),
        read_partition,
        SEQUENCE_SCHEMA,
    )


def token_matrices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack the corpus into 2,048-token sequences, write them to ``output`` and read them back."""
    output = output or new_temp_path(spark, "token-matrices")
    encoder = DocumentEncoder(
        get_vocabulary_path("byte_bpe_50k.json", tokenizer_dir), END_OF_TEXT_ID
    )
    fmt = MatrixFormat(pad_id=END_OF_TEXT_ID)
    write_token_files(read_corpus(spark, data_dir), encoder, output, fmt)
    return read_token_files(spark, output)


def _unsigned_dtype(max_value: int) -> np.dtype:
    return np.dtype("<u2" if max_value < 1 << 16 else "<u4")


def _pack_block(
    pieces: list[Piece], fmt: MatrixFormat, id_dtype: np.dtype
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Build a block's token id matrix and segment metadata arrays."""
    bins = best_fit_decreasing(
        [len(piece.ids) for piece in pieces], fmt.sequence_length
    )
    ids = np.full((len(bins), fmt.sequence_length), fmt.pad_id, id_dtype)
    position_range = np.arange(
        fmt.sequence_length, dtype=_unsigned_dtype(fmt.sequence_length - 1)
    )
    position_ids = np.zeros(ids.shape, position_range.dtype)
    packed_pieces, ends = [], []
    for row, piece_indices in enumerate(bins):
        end = 0
        for piece in map(pieces.__getitem__, piece_indices):
            start, end = end, end + len(piece.ids)
            ids[row, start:end] = piece.ids
            position_ids[row, start:end] = position_range[: end - start]
            packed_pieces.append(piece)
            ends.append(end)
    return ids, {
        "position_ids": position_ids,
        "row_starts": np.cumsum([0, *map(len, bins)]),
        "ends": np.array(ends, np.int32),
        "doc_ids": np.array([piece.doc_id or 0 for piece in packed_pieces], np.int64),
        "has_id": np.array([piece.doc_id is not None for piece in packed_pieces]),
        "doc_starts": np.array([piece.start for piece in packed_pieces], np.int64),
    }


def _write_block(folder: str, prefix: str, ids: np.ndarray, segments: dict) -> tuple:
    """Write a block's ids and segments files, and return its manifest row."""
    hasher = xxh3_64(ids)
    checksum = hasher.hexdigest()
    for array in segments.values():
        hasher.update(array)
    block = f"{prefix}-{hasher.hexdigest()}"
    with create_file(f"{folder}/{block}.ids.npy") as stream:
        np.save(stream, ids)
    archive = io.BytesIO()
    np.savez_compressed(archive, **segments)
    with create_file(f"{folder}/{block}.segments.npz") as stream:
        stream.write(archive.getbuffer())
    n_tokens = segments["ends"][segments["row_starts"][1:] - 1].sum()
    return block, len(ids), len(segments["ends"]), int(n_tokens), checksum


def _read_block(folder: str, block: str, checksum: str) -> Iterator[tuple]:
    with open_file(f"{folder}/{block}.ids.npy") as stream:
        ids = np.lib.format.read_array(stream)
    if xxh3_64_hexdigest(ids) != checksum:
        raise ValueError(f"{folder}/{block}.ids.npy has changed since it was written")
    with open_file(f"{folder}/{block}.segments.npz") as stream:
        segments = dict(np.load(io.BytesIO(stream.read())))
    doc_ids = np.where(segments["has_id"], segments["doc_ids"], None).tolist()
    ends = segments["ends"].tolist()
    doc_starts = segments["doc_starts"].tolist()
    row_starts = segments["row_starts"].tolist()
    for row, span in enumerate(map(slice, row_starts, row_starts[1:])):
        row_bytes = ids[row].tobytes(), segments["position_ids"][row].tobytes()
        yield block, row, ends[span][-1], *row_bytes, [0, *ends[span]], doc_ids[
            span
        ], doc_starts[span]
