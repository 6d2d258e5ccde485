"""Pack a corpus into training sequences using a single global cutting-stock plan.

Documents are split into chunks only where necessary. Spark computes a histogram of chunk lengths,
the plan is built from it, and the chunks of each size are ranked and assigned to the plan's slots.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from caseledger.llm.corpus import read_corpus, select_texts
from caseledger.llm.cutting_stock import plan_bins, choose_size_classes
from caseledger.llm.quotas import assign_quotas, create_lookup_table
from caseledger.llm.tasks import map_partitions
from caseledger.llm.tokens import (
    ID_DTYPE,
    SEQUENCE_LENGTH,
    DocumentEncoder,
    get_vocabulary_path,
)
from caseledger.operators.frames import aggregate, with_columns
from caseledger.workspace import materialize

# Maximum number of size classes (LP rows). Other lengths are rounded up to the next class.
MAX_SIZES = 256
END_ID = 1


class _PackingLayout(NamedTuple):
    """The mapping from ``length`` to ``size`` class, and the slot quotas for each size."""

    classes: pd.DataFrame
    quotas: pd.DataFrame
    n_sequences: int


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    sequence_length: int = SEQUENCE_LENGTH,
    max_padding: float = 0.01,
    with_ids: bool = True,
) -> DataFrame:
    """Add a ``sequence_id`` and ``offset``, contiguous from 0, to each ``split_documents`` chunk.

    Initially only documents longer than a sequence are split. If padding per token then exceeds
    ``max_padding`` (e.g. when most lengths are just over half a sequence), the short chunks are
    split to half a sequence, then a quarter and so on, until it is within the limit. Chunks of the
    same size are assigned in order of id and start, and each duplicate gets its own slot. If
    ``with_ids`` is false, token ids are not materialized.
    """

    def materialize_chunks(max_remainder: int) -> tuple[DataFrame, pd.Series]:
        chunks = split_documents(documents, encoder, sequence_length, max_remainder)
        numbered = with_columns(chunks, serial="monotonically_increasing_id()")
        materialized = materialize(numbered if with_ids else numbered.drop("ids"))
        histogram = materialized.groupBy("length").count().toArrow().to_pandas()
        return materialized, histogram.set_index("length")["count"].sort_index()

    max_remainder = sequence_length
    chunks, counts = materialize_chunks(max_remainder)
    layout = _plan_layout(counts, sequence_length)
    # Allow one extra sequence, since the last is padded regardless of how documents are split.
    max_sequences = counts @ counts.index / sequence_length * (1 + max_padding) + 1
    while layout.n_sequences > max_sequences and max_remainder > 1:
        max_remainder //= 2
        layout = _plan_layout(
            _split_remainders(counts, sequence_length, max_remainder), sequence_length
        )
    if max_remainder < sequence_length:
        chunks, counts = materialize_chunks(max_remainder)
        layout = _plan_layout(counts, sequence_length)
    return chunks.join(_assign_positions(chunks, layout), "serial").drop("serial")


def split_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    sequence_length: int = SEQUENCE_LENGTH,
    max_remainder: int | None = None,
) -> DataFrame:
    """Tokenize documents and split them into chunks.

    Each chunk has ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and ``ids``.
    Token ids are little-endian unsigned 32-bit integers. Null or empty text produces only the end
    token. Each row is split independently, so null document ids and duplicate rows pass through.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def split_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in broadcast_encoder.value.pieces(
            rows, sequence_length, max_remainder
        ):
            yield chunk.doc_id, chunk.start, len(
                chunk.ids
            ), chunk.doc_tokens, chunk.ids.tobytes()

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_partitions(select_texts(documents), split_partition, schema).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "ids"
    )


def assemble_sequences(
    packed: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Build each sequence's padded ``ids``, ``n_tokens``, ``doc_ids`` and ``offsets``."""
    chunks = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    concatenated_ids = "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more))"
    padding = np.array([pad_id], ID_DTYPE).tobytes().hex()
    return aggregate(
        packed, ["sequence_id"], pieces=chunks, n_tokens="sum(length)"
    ).selectExpr(
        "sequence_id",
        f"rpad({concatenated_ids}, {sequence_length * ID_DTYPE.itemsize}, X'{padding}') AS ids",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def load_byte_level_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    """Load the 50,257-token byte-level BPE encoder, which appends ``END_ID`` to each document."""
    return DocumentEncoder(
        get_vocabulary_path("byte_bpe_50k.json", tokenizer_dir), END_ID
    )


def sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document chunk when packed into 2,048-token sequences."""
    encoder = load_byte_level_encoder(tokenizer_dir)
    return pack_documents(read_corpus(spark, data_dir), encoder, with_ids=False)


def _split_remainders(
    counts: pd.Series, sequence_length: int, max_remainder: int
) -> pd.Series:
    """Return the length histogram after splitting all partial chunks to ``max_remainder``."""
    partial = counts[counts.index < sequence_length]
    whole = pd.Series({max_remainder: partial @ (partial.index // max_remainder)})
    parts = pd.concat(
        [
            counts.drop(partial.index),
            whole,
            partial.set_axis(partial.index % max_remainder),
        ]
    )
    return parts[(parts > 0) & (parts.index > 0)].groupby(level=0).sum()


def _plan_layout(counts: pd.Series, sequence_length: int) -> _PackingLayout:
    """Plan one quota per (pattern, size) pair, numbering each pattern's sequences consecutively."""
    lengths = counts.index.to_numpy()
    sizes = choose_size_classes(lengths, counts.to_numpy(), MAX_SIZES)
    classes = pd.DataFrame(
        {"length": lengths, "size": sizes[np.searchsorted(sizes, lengths)]}
    )
    demand = counts.groupby(classes["size"].to_numpy()).sum().to_numpy()
    quotas, n_sequences = [], 0
    for pattern, n_bins in plan_bins(sizes, demand, sequence_length):
        for item in np.flatnonzero(pattern):
            quotas.append(
                (sizes[item], pattern[item] * n_bins, pattern[item], n_sequences)
            )
        n_sequences += n_bins
    columns = ["size", "n_rows", "per_sequence", "first_sequence"]
    return _PackingLayout(
        classes, pd.DataFrame(quotas, columns=columns, dtype=int), n_sequences
    )


def _assign_positions(chunks: DataFrame, layout: _PackingLayout) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk, keyed by ``serial``."""
    with_sizes = chunks.drop("ids").join(
        create_lookup_table(chunks, layout.classes), "length"
    )
    with_quotas = assign_quotas(
        with_sizes, "size", ["doc_id", "start", "serial"], layout.quotas
    )
    assigned = with_columns(
        with_quotas, sequence_id="first_sequence + place DIV per_sequence"
    )
    cumulative_length = (
        "sum(length) OVER (PARTITION BY sequence_id ORDER BY size DESC, place)"
    )
    return assigned.selectExpr(
        "serial", "sequence_id", f"{cumulative_length} - length AS offset"
    )
