"""Document fingerprinting based on closed syncmers.

A k-mer is a substring of ``k`` code points. It is a *closed syncmer* if its minimum-hash s-mer
(substring of length ``s``) is at its start or end (Edgar, "Syncmers are more sensitive than
minimizers for selecting conserved k-mers in biological sequences", 2021). Closed syncmers serve as
anchors. Selection depends only on the k-mer, so a passage has the same anchors wherever it appears,
and any passage of ``2k - s - 1`` code points has at least one. About ``2 / (k - s + 1)`` of all
positions are anchors.

A fingerprint is the base64 encoding of a text's anchors in order. Each anchor takes one byte for
the gap from the previous anchor and four bytes for its hash.
"""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from caseledger.functions.sql import quoted, struct_of
from caseledger.llm.corpus import unwrap_rows, sanitize_text
from caseledger.llm.tasks import map_partitions
from caseledger.workspace import distribute_library

ANCHOR_DTYPE = np.dtype([("gap", "u1"), ("hash", "<u4")])

# Odd multipliers with good bit mixing, taken from the MurmurHash3 finalizer.
_BASE = np.uint32(0x85EBCA6B)
_MIXER = np.uint32(0xC2B2AE35)


class Match(NamedTuple):
    """Similarity and alignment of two fingerprints.

    ``likeness`` is the multiset Jaccard similarity of their anchors, or 1 if both are empty.
    ``shift`` is the most common offset of a shared anchor from the first text to the second, in
    code points, with ties going to the lowest. ``n_aligned`` of the ``n_shared`` anchors have that
    offset, and their start positions in the first text range from ``first_anchor`` to
    ``last_anchor``. ``shift`` and both positions are null if no anchor is shared.
    """

    likeness: float
    n_shared: int
    n_aligned: int = 0
    shift: int | None = None
    first_anchor: int | None = None
    last_anchor: int | None = None


_MATCH_TYPE = pa.struct(
    {"likeness": pa.float64()} | dict.fromkeys(Match._fields[1:], pa.int64())
)


@dataclass(frozen=True)
class Syncmers:
    """The k-mer and s-mer lengths. Only fingerprints built with the same lengths are comparable."""

    k: int = 24
    s: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError("s must be positive, and k between 1 and 255 above it")

    def anchors(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of a text's closed syncmers. Tied minima qualify.

        A text too short to have any is treated as a single anchor. Empty text has no anchors.
        """
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        if len(code_points) >= self.k:
            smer_hashes = substring_hashes(code_points, self.s)
            last = self.k - self.s
            edge_minima = np.minimum(smer_hashes[:-last], smer_hashes[last:])
            positions = np.flatnonzero(
                edge_minima == _sliding_minima(smer_hashes, last + 1)
            )
            if len(positions):
                parts = [
                    smer_hashes[positions + offset]
                    for offset in (*range(0, last, self.s), last)
                ]
                return positions, _combine_hashes(parts)
        text_hash = (
            substring_hashes(code_points, len(code_points)) if text else code_points
        )
        return np.zeros(len(text_hash), np.int64), text_hash

    def fingerprint(self, text: str) -> str:
        """Return the anchors of the full text as a base64 string."""
        positions, hashes = self.anchors(text)
        packed = np.empty(len(positions), ANCHOR_DTYPE)
        packed["gap"], packed["hash"] = np.diff(positions, prepend=0), hashes
        return base64.b64encode(packed.tobytes()).decode()


def substring_hashes(code_points: np.ndarray, width: int) -> np.ndarray:
    """Return the 32-bit hash of each substring of ``width`` code points."""
    return _combine_hashes(
        [code_points[i : len(code_points) - width + 1 + i] for i in range(width)]
    )


def match(first: str, second: str) -> Match:
    """Compare two fingerprints. Occurrences of a duplicate anchor are paired in position order."""
    (left_keys, left_positions), (right_keys, right_positions) = _index_anchors(
        first
    ), _index_anchors(second)
    _, left_idx, right_idx = np.intersect1d(
        left_keys, right_keys, assume_unique=True, return_indices=True
    )
    n_union = len(left_keys) + len(right_keys) - len(left_idx)
    if not len(left_idx):
        return Match(likeness=float(n_union == 0), n_shared=0)
    offsets = right_positions[right_idx] - left_positions[left_idx]
    shifts, counts = np.unique(offsets, return_counts=True)
    shift = int(shifts[counts.argmax()])
    aligned = left_positions[left_idx[offsets == shift]]
    span = int(aligned.min()), int(aligned.max())
    return Match(len(left_idx) / n_union, len(left_idx), len(aligned), shift, *span)


def with_fingerprints(
    df: DataFrame, syncmers: Syncmers = Syncmers(), /, **text_columns: str
) -> DataFrame:
    """Add or replace a full-text fingerprint column for each ``name=text_column`` argument.

    Null text is treated as empty and yields an empty string. Rows are processed independently.
    """
    distribute_library(df.sparkSession)

    @arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(syncmers.fingerprint, _iter_texts(texts)), pa.string(), size=len(texts)
        )

    text_exprs = {
        name: F.expr(sanitize_text(quoted(column)))
        for name, column in text_columns.items()
    }
    return df.withColumns(
        {name: fingerprint(expr) for name, expr in text_exprs.items()}
    )


def with_matches(df: DataFrame, /, **column_pairs: tuple[str, str]) -> DataFrame:
    """Add or replace a ``Match`` column for each ``name=(column, column)`` pair of fingerprints.

    A null fingerprint is treated as the fingerprint of empty text.
    """
    distribute_library(df.sparkSession)

    @arrow_udf(from_arrow_type(_MATCH_TYPE))
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            list(map(match, _iter_texts(left), _iter_texts(right))), _MATCH_TYPE
        )

    return df.withColumns(
        {name: compare(*map(quoted, pair)) for name, pair in column_pairs.items()}
    )


def compare_texts(
    df: DataFrame, columns: Sequence[str], syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Replace text columns with ``fingerprints`` and the ``matches`` of the first against the rest.

    Combines ``with_fingerprints`` and ``with_matches`` in a single pass that uses less memory.
    """

    def compare_partition(wrapped_rows: Iterator[tuple]) -> Iterator[tuple]:
        for row, *texts in wrapped_rows:
            first, *others = fingerprints = list(map(syncmers.fingerprint, texts))
            yield row, fingerprints, [match(first, other) for other in others]

    passthrough_expr = (
        f"{struct_of(name for name in df.columns if name not in columns)} AS row"
    )
    texts_df = df.selectExpr(
        passthrough_expr, *(sanitize_text(quoted(name)) for name in columns)
    )
    result_types = {
        "fingerprints": pa.list_(pa.string()),
        "matches": pa.list_(_MATCH_TYPE),
    }
    schema = StructType(
        [texts_df.schema["row"], *from_arrow_type(pa.struct(result_types))]
    )
    return unwrap_rows(
        map_partitions(texts_df, compare_partition, schema), *result_types
    )


def _iter_texts(texts: pa.Array) -> Iterator[str]:
    return (text.as_py() or "" for text in texts)


def _combine_hashes(parts: list[np.ndarray]) -> np.ndarray:
    hashes = parts[0] + np.uint32(1)
    for part in parts[1:]:
        hashes *= _BASE
        hashes += part
    hashes ^= hashes >> 16
    hashes *= _MIXER
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window, doubling the window size up to ``width``."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size = window_size + step
    return values


def _index_anchors(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's unique key (hash packed with occurrence index) and its position."""
    anchors = np.frombuffer(base64.b64decode(fingerprint), ANCHOR_DTYPE)
    positions = np.cumsum(anchors["gap"], dtype=np.int64)
    sorted_anchors = np.sort(anchors["hash"].astype(np.int64) << 31 | positions)
    hashes = sorted_anchors >> 31
    occurrence_idx = np.arange(len(hashes)) - np.searchsorted(hashes, hashes)
    return hashes << 31 | occurrence_idx, sorted_anchors & ((1 << 31) - 1)
