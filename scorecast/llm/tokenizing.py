"""Shared tokenization utilities: the token id format and a cache that encodes each distinct word once."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from scorecast.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    concat_binary_runs,
)

# A text's token ids are stored as one binary value of little-endian uint32s, which a trainer can memory-map directly.
TOKEN_ID_DTYPE = np.dtype("<u4")
BATCH_BYTES = 4 << 20
CACHE_BYTES = 24 << 20


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordMemo:
    """Encodes texts word by word, calling ``encode_words`` only for uncached words.

    Texts are split before every space that follows a visible character, so the tokenizer must start a new
    token there, as those with a byte-level or whitespace pre-tokenizer do. The cache stops growing at
    ``CACHE_BYTES``; by then it holds the frequent words, which tend to appear early.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]):
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.large_binary())

    def __enter__(self) -> "WordMemo":
        return self

    def __exit__(self, *_) -> None:
        """Release the cache's memory. The Python worker is reused, and its next task may allocate outside Arrow."""
        self._words = self._ids = pa.array([], pa.large_binary())
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. A null text produces no tokens."""
        data, offsets = to_bytes_and_offsets(texts)
        boundaries = _find_word_boundaries(data, offsets)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        new_words = (
            dict_encoded.dictionary[num_cached:]
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        token_ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if dict_encoded.dictionary.nbytes + token_ids.nbytes <= CACHE_BYTES:
            self._words, self._ids = dict_encoded.dictionary, token_ids
        return concat_binary_runs(
            token_ids.take(dict_encoded.indices[num_cached:]),
            np.searchsorted(boundaries, offsets),
        )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find text boundaries and spaces after printable ASCII or U+00C0 to U+07FF (ranges without whitespace)."""
    prev_byte = data[1:-1]
    second_prev_byte = data[:-2]
    follows_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (second_prev_byte >= 0xC3) & (second_prev_byte <= 0xDF)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (data[2:] == 0x20) & follows_visible
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
