"""Tokenize documents with a ``tokenizers`` vocabulary file and split them to fit a sequence."""

import itertools
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

ID_DTYPE = np.dtype("<u4")
SEQUENCE_LENGTH = 2048

# Byte-level BPE pre-tokenization pattern, written to avoid backtracking.
BYTE_LEVEL_SPLIT = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s"
)

# tiktoken slows down or fails on whitespace or non-whitespace runs longer than this.
LONG_RUN_LENGTH = 20_000
_RUN_PATTERN = re.compile(rf"\S{{{LONG_RUN_LENGTH // 2}}}|\s{{{LONG_RUN_LENGTH // 2}}}")


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class Piece(NamedTuple):
    """A slice of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class DocumentEncoder:
    """Encodes text as token ids followed by ``end_id``, treating special tokens as ordinary text.

    The ids match those from ``tokenizers``. Plain byte-level BPE uses tiktoken, which produces the
    same ids several times faster. The vocabulary is serialized with the encoder, so executors do
    not need a copy of the file.
    """

    def __init__(self, path: str | Path, end_id: int) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end = np.array([end_id], ID_DTYPE)
        config = json.loads(self._definition)
        added_ids = [token["id"] for token in config["added_tokens"]]
        self.largest_id = max(len(config["model"]["vocab"]) - 1, end_id, *added_ids)
        self._ranks = _merge_ranks(config)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the full text, followed by ``end_id``."""
        if self._ranks and not _has_long_run(text):
            ids = self._rank_encoder.encode_to_numpy(text, disallowed_special=())
        else:
            ids = np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, ID_DTYPE
            )
        return np.concatenate([ids, self._end], dtype=ID_DTYPE)

    def pieces(
        self,
        documents: Iterable[tuple],
        length: int,
        remainder_length: int | None = None,
    ) -> Iterator[Piece]:
        """Encode each (id, text) row into pieces of ``length`` tokens plus a shorter remainder.

        If ``remainder_length`` is set, the remainder is further split into pieces of at most that
        many tokens. No tokens are dropped.
        """
        for doc_id, text in documents:
            ids = self.encode(text)
            full_end = len(ids) - len(ids) % length
            offsets = [
                *range(0, full_end, length),
                *range(full_end, len(ids), remainder_length or length),
            ]
            for start, end in itertools.pairwise([*offsets, len(ids)]):
                yield Piece(doc_id, start, len(ids), ids[start:end])

    @cached_property
    def _rank_encoder(self) -> Encoding:
        return Encoding(
            "byte-level",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer


def _has_long_run(text: str) -> bool:
    """Check for a whitespace or non-whitespace run that may be too long for tiktoken.

    Any such run covers a full stride of ``LONG_RUN_LENGTH // 2``, so only strides are checked.
    """
    return any(
        _RUN_PATTERN.match(text, start)
        for start in range(0, len(text), LONG_RUN_LENGTH // 2)
    )


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, else ``None``."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        "merges" in model
        and not any(map(model.get, unsupported_options))
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    # The file stores printable, non-space bytes as is and maps the rest to U+0100 onward.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(n): b for n, b in enumerate(remapped, 256)
    }
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    if not vocab.keys() >= {*char_to_byte, *merged} or merged != sorted(
        merged, key=vocab.get
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in (*char_to_byte, *merged)
    }
