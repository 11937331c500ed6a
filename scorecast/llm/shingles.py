"""Word splitting and shingling for UTF-8 text. Words are split on ASCII whitespace, and only A-Z is lowercased."""

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise, repeat

import numpy as np
import xxhash

from scorecast.llm.arrays import lengths_to_offsets, batch_slices
from scorecast.llm.xxh64 import hash_ranges

SEED = 42
# Split long texts one block at a time, since a word object uses ten times the memory of its raw bytes.
BLOCK_BYTES = 1 << 20
# Above this shingle size, slicing the joined text is faster than joining each shingle separately.
SHORT_TEXT_WORDS = 12
BYTE_NORMALIZATION_TABLE = re.sub(rb"\s", b" ", bytes(range(256)).lower())


def split_words(text: bytes) -> list[bytes]:
    """Lowercase the text and split it on ASCII whitespace."""
    return text.lower().split()


def word_starts(text: bytes) -> np.ndarray:
    """Return the byte offset of each word, followed by the text's length."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return np.append(np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text))


def iter_shingles(words: Sequence[bytes], size: int) -> Iterator[bytes]:
    """Iterate over all shingles of ``size`` consecutive words, joined by spaces."""
    if size <= SHORT_TEXT_WORDS:
        return map(b" ".join, zip(*[words[offset:] for offset in range(size)]))
    text = b" ".join(words)
    starts = list(accumulate([len(word) + 1 for word in words], initial=0))
    return (text[start : stop - 1] for start, stop in zip(starts, starts[size:]))


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Return the XXH64 of each shingle, including duplicates. A text of 1 to ``size`` words is a single shingle."""
    block_hashes, words = [np.empty(0, np.uint64)], []
    for block in _iter_text_blocks(text):
        words = words[max(0, len(words) - size + 1) :] + split_words(block)
        block_hashes.append(
            np.fromiter(
                map(xxhash.xxh64_intdigest, iter_shingles(words, size), repeat(SEED)),
                np.uint64,
            )
        )
    hashes = np.concatenate(block_hashes)
    return (
        hashes
        if len(hashes) or not words
        else np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
    )


def shingle_hashes_of(texts: Sequence[bytes], size: int) -> list[np.ndarray]:
    """Compute :func:`shingle_hashes` for each text, in batches to avoid allocating an object per word."""
    slices = batch_slices(
        lengths_to_offsets(np.array([len(text) for text in texts])), 2 * BLOCK_BYTES
    )
    return [
        hashes
        for batch_slice in slices
        for hashes in _hash_shingles_batched(texts[batch_slice], size)
    ]


def _hash_shingles_batched(texts: Sequence[bytes], size: int) -> Iterator[np.ndarray]:
    """Hash shingles as byte ranges of a whitespace-normalized buffer. Very long or short texts are hashed separately."""
    batch_texts = [text if len(text) <= BLOCK_BYTES else b"" for text in texts]
    data = np.frombuffer(
        b" ".join([b"", *batch_texts, b""]).translate(BYTE_NORMALIZATION_TABLE),
        np.uint8,
    )
    extra_spaces = np.flatnonzero((data[1:] == 0x20) & (data[:-1] == 0x20)) + 1
    data = np.delete(data, extra_spaces)
    text_offsets = lengths_to_offsets(np.array([len(text) + 1 for text in batch_texts]))
    spaces = np.flatnonzero(data == 0x20)
    hashes = hash_ranges(data, spaces[:-size] + 1, spaces[size:], SEED)
    word_offsets = np.searchsorted(
        spaces, text_offsets - np.searchsorted(extra_spaces, text_offsets, "right")
    )
    for text, (start, stop) in zip(texts, pairwise(word_offsets.tolist())):
        yield (
            hashes[start : stop - size + 1]
            if stop - start >= size
            else shingle_hashes(text, size)
        )


def _iter_text_blocks(text: bytes) -> Iterator[bytes]:
    start = 0
    while whitespace := re.compile(rb"\s").search(text, start + BLOCK_BYTES):
        yield text[start : whitespace.end()]
        start = whitespace.end()
    yield text[start:]
