"""Batch tokenization with a cache that avoids re-encoding repeated words."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate size limit of a worker's cache. The cache is cleared once it exceeds this.
MAX_CACHE_BYTES = 24 << 20

ID_LISTS = pa.list_(pa.int32())


class WordCache:
    """Encodes UTF-8 texts for a tokenizer whose tokens never span word boundaries.

    ``find_word_starts`` returns a mask of those boundaries over a byte array; it may miss some.
    ``encode_words`` takes distinct words and returns a list of token IDs for each.
    """

    def __init__(
        self,
        find_word_starts: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], pa.ListArray],
    ) -> None:
        self._word_starts = find_word_starts
        self._encode_words = encode_words
        self._forget()

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token IDs for each text."""
        content = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_start = np.append(self._word_starts(np.frombuffer(content, np.uint8)), True)
        is_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, content))
        )
        dict_array = words.dictionary_encode()
        encoded = self._ids_of(dict_array.dictionary).take(dict_array.indices)
        token_ids, token_offsets = encoded.values.to_numpy(), encoded.offsets.to_numpy()
        token_offsets = token_offsets[
            np.searchsorted(word_offsets, text_offsets.astype(np.int32))
        ]
        return [
            token_ids[start:end] for start, end in zip(token_offsets, token_offsets[1:])
        ]

    def _ids_of(self, distinct_words: pa.StringArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        # Build the hash table on the requested words (the small side) and probe it with the cache.
        request_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[request_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            new_words = distinct_words.take(misses)
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(new_words.to_pylist())]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], ID_LISTS)
