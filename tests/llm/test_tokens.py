"""Tests for the document encoder, using the ``tokenizers`` package as the reference."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caseledger.llm.tokens import DocumentEncoder, get_vocabulary_path
from tests.llm.samples import needs_vocabularies

pytestmark = needs_vocabularies

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x1c",
    "'s",
    "'ll",
    "'",
    "the",
    "12",
    "é",
    "…",
]


@cache
def encoder(name: str = BYTE_LEVEL_VOCABULARY) -> DocumentEncoder:
    return DocumentEncoder(get_vocabulary_path(name), end_id=1)


@cache
def _load_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_with_reference(
    text: str | None, name: str = BYTE_LEVEL_VOCABULARY
) -> list[int]:
    return [
        *_load_reference_tokenizer(name)
        .encode(text or "", add_special_tokens=False)
        .ids,
        1,
    ]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join))
def test_encode_matches_reference_for_arbitrary_text(text):
    assert encoder().encode(text).tolist() == encode_with_reference(text)


@pytest.mark.parametrize("unit", ["a", " ", "\n ", "=", "<|endoftext|>"])
@pytest.mark.parametrize("repeats", [9_000, 200_000])
def test_encode_matches_reference_for_long_runs(unit, repeats):
    text = f"x {unit * (repeats // len(unit))}y"
    assert encoder().encode(text).tolist() == encode_with_reference(text)


def test_encode_matches_reference_for_word_bpe_vocabulary():
    name = "word_bpe_49k.json"
    text = "Mixed  Case\nand çedillas"
    assert encoder(name).encode(text).tolist() == encode_with_reference(text, name)
