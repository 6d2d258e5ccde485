"""Encode and decode documents with a SentencePiece vocabulary.

The ``sentencepiece`` package is only used to read the model file and apply its text normalization.
Segmentation uses the batched search in ``viterbi``, once per distinct word. No shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from caseledger.llm.corpus import read_corpus, select_texts
from caseledger.llm.tasks import map_partitions, iter_text_batches
from caseledger.llm.tokens import get_vocabulary_path
from caseledger.llm.viterbi import ViterbiSegmenter
from caseledger.llm.word_cache import WordCache

SPACE_MARK = "▁"

_PieceType = ModelProto.SentencePiece
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class SentencePieceModel:
    """A unigram or BPE model. It embeds the model bytes, so executors do not need the file.

    A BPE model's user-defined symbols are extracted first by leftmost-longest match and are never
    merged. Unigram models with such symbols are rejected, as are models with unused pieces or
    pieces that span words.
    """

    def __init__(self, path: str | Path) -> None:
        self._serialized = Path(path).read_bytes()
        model = ModelProto.FromString(self._serialized)
        _check_supported(model)
        self._is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        self._unknown_id = model.trainer_spec.unk_id
        self._pieces = {}
        self._byte_ids = {}
        self._symbol_ids = {}
        surfaces = [b""] * len(model.pieces)
        for piece_id, entry in enumerate(model.pieces):
            if entry.type == _PieceType.NORMAL:
                self._pieces[entry.piece] = (piece_id, entry.score)
                surfaces[piece_id] = entry.piece.replace(SPACE_MARK, " ").encode()
            elif entry.type == _PieceType.USER_DEFINED:
                self._symbol_ids[entry.piece.encode()] = piece_id
                surfaces[piece_id] = entry.piece.replace(SPACE_MARK, " ").encode()
            elif entry.type == _PieceType.BYTE:
                surfaces[piece_id] = bytes([int(entry.piece.strip("<>"), 16)])
                self._byte_ids[surfaces[piece_id][0]] = piece_id
        surfaces[self._unknown_id] = model.trainer_spec.unk_surface.encode()
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_silent = np.array([not surface for surface in surfaces])
        adds_space = model.normalizer_spec.add_dummy_prefix
        self._has_added_space = [
            adds_space and p.piece[0] == SPACE_MARK for p in model.pieces
        ]

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode each text as token ids, without BOS or EOS tokens."""
        encode = self._encode_around_symbols if self._symbol_ids else self._cache.encode
        encoded = encode([self._processor.normalize(text).encode() for text in texts])
        return (
            encoded
            if self._byte_ids
            else [self._with_unknowns_joined(ids) for ids in encoded]
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode ids to text, skipping control tokens and treating out-of-range ids as unknown."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        ids = ids[~self._is_silent[ids]]
        if not len(ids):
            return ""
        surfaces = self._surfaces.take(ids)
        start = int(self._has_added_space[ids[0]])
        content = surfaces.buffers()[2][start : surfaces.total_values_length]
        try:
            return str(content, "utf-8")
        except UnicodeDecodeError:
            return _ESCAPED_BYTE.sub("\ufffd", str(content, "utf-8", "surrogateescape"))

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _segmenter(self) -> ViterbiSegmenter:
        return ViterbiSegmenter(self._pieces, self._unknown_id, self._is_bpe)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._word_starts, self._encode_words)

    @cached_property
    def _is_boundary(self) -> np.ndarray:
        """Byte-pair lookup: true if the second starts a character and no piece has the pair."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        pairs = {
            pair
            for text in map(str.encode, self._pieces)
            for pair in zip(text, text[1:])
        }
        for first, second in pairs:
            is_boundary[first, second] = False
        return is_boundary

    @cached_property
    def _symbols(self) -> re.Pattern[bytes]:
        longest_first = sorted(self._symbol_ids, key=len, reverse=True)
        return re.compile(b"(%b)" % b"|".join(map(re.escape, longest_first)))

    def _encode_around_symbols(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Split on user-defined symbols (kept at odd indices) and encode the rest in one batch."""
        split_texts = list(map(self._symbols.split, texts))
        encoded = iter(
            self._cache.encode([part for parts in split_texts for part in parts[::2]])
        )
        for parts in split_texts:
            parts[::2] = [next(encoded) for _ in parts[::2]]
            parts[1::2] = [[self._symbol_ids[symbol]] for symbol in parts[1::2]]
        return [np.concatenate(parts, dtype=np.int32) for parts in split_texts]

    def _word_starts(self, content: np.ndarray) -> np.ndarray:
        """Flag the start of each run of space marks and each boundary that no piece spans."""
        width = len(mark := SPACE_MARK.encode())
        padded = np.pad(content, width)
        is_mark = np.all(
            [padded[i : i + len(content) + width] == mark[i] for i in range(width)], 0
        )
        is_start = is_mark[width:] & ~is_mark[:-width]
        is_start[1:] |= self._is_boundary[content[:-1], content[1:]]
        return is_start

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        index_batches, id_batches = [], []
        for word_indices, code_points, paths in self._segmenter.segment(words):
            if self._byte_ids and (paths == self._unknown_id).any():
                paths = self._with_bytes_for_unknowns(code_points, paths)
            offsets = np.append(0, np.cumsum((paths >= 0).sum(axis=1)))
            index_batches.append(word_indices)
            id_batches.append(pa.ListArray.from_arrays(offsets, paths[paths >= 0]))
        return pa.concat_arrays(id_batches).take(
            np.argsort(np.concatenate(index_batches))
        )

    def _with_bytes_for_unknowns(
        self, code_points: np.ndarray, paths: np.ndarray
    ) -> np.ndarray:
        """Apply UTF-8 byte fallback to unknown characters, padding each character to four slots."""
        is_unknown = paths == self._unknown_id
        unique_codes, inverse = np.unique(code_points[is_unknown], return_inverse=True)
        byte_ids = [
            [self._byte_ids[byte] for byte in chr(code).encode()]
            for code in unique_codes
        ]
        padded = np.full((*paths.shape, 4), -1, paths.dtype)
        padded[..., 0] = paths
        padded[is_unknown] = np.array(
            [ids + [-1] * (4 - len(ids)) for ids in byte_ids]
        )[inverse]
        return padded.reshape(len(paths), -1)

    def _with_unknowns_joined(self, ids: np.ndarray) -> np.ndarray:
        return ids[(ids != self._unknown_id) | (np.diff(ids, prepend=-1) != 0)]


def encode_documents(documents: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id``, ``ids``, ``n_ids`` and ``is_lossless``.

    ``is_lossless`` is true if the text round-trips exactly. It is false if normalization changed
    the text, a character is unknown, or the text contains the space mark U+2581. Null text is
    treated as empty and has no tokens. Null document ids and duplicate rows pass through. Ties
    between segmentations with equal scores are broken by the longest last piece.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def encode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_ids, texts in iter_text_batches(rows):
            for doc_id, text, ids in zip(
                doc_ids, texts, broadcast_model.value.encode(texts), strict=True
            ):
                yield doc_id, ids, len(ids), broadcast_model.value.decode(ids) == text

    schema = "doc_id bigint, ids array<int>, n_ids bigint, is_lossless boolean"
    return map_partitions(select_texts(documents), encode_partition, schema)


def decode_documents(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null token ids are skipped, and a null array decodes to an empty string.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, broadcast_model.value.decode(np.array(ids or [], int)))
            for doc_id, ids in rows
        )

    token_ids = encoded.selectExpr("CAST(doc_id AS bigint)", "array_compact(ids)")
    return map_partitions(token_ids, decode_partition, "doc_id bigint, text string")


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids, with a round-trip check."""
    model = SentencePieceModel(
        get_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return encode_documents(read_corpus(spark, data_dir), model)


def _check_supported(model: ModelProto) -> None:
    if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    for entry in model.pieces:
        if entry.type == _PieceType.USER_DEFINED:
            if model.trainer_spec.model_type == TrainerSpec.UNIGRAM:
                raise ValueError(
                    f"the unigram model has the user-defined piece {entry.piece!r}"
                )
        elif entry.type == _PieceType.UNUSED or SPACE_MARK in entry.piece.lstrip(
            SPACE_MARK
        ):
            raise ValueError(f"the piece {entry.piece!r} is unused or spans words")
