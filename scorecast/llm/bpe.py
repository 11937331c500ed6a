"""Byte-level BPE encoding and decoding, using contiguous rank arrays to select merges."""

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers
from tokenizers.pre_tokenizers import Split

from scorecast.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    concat_binary_runs,
    lengths_to_offsets,
    text_batch_slices,
)
from scorecast.llm.tokenizing import TOKEN_ID_DTYPE, BATCH_BYTES, WordMemo

# Pre-tokenization patterns for the two supported tokenizer families: contractions, then letters, digits and symbols.
# The first keeps all whitespace. The second drops it and is used with lowercasing and an end-of-word suffix.
SPACED_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BARE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": BARE_WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
BARE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Scanning for the lowest rank is quadratic in word length, so longer words use a heap instead.
SHORT_WORD_BYTES = 64
NO_MERGE = np.iinfo(np.uint32).max


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each full ``text``, adding ``ids`` (see ``tokenizing.TOKEN_ID_DTYPE``) and ``n_tokens``. No shuffle.

    Special tokens are not added, but any that appear literally in a text get their ids. A null text has no ids.
    Every row is encoded independently, including duplicates.
    """
    codec = BytePairCodec.from_file(tokenizer_file)

    @F.arrow_udf("binary")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with WordMemo(codec.encode) as word_cache:
            for texts in batches:
                for batch_slice in text_batch_slices(texts, BATCH_BYTES):
                    yield word_cache.encode(texts[batch_slice]).cast(pa.binary())

    return _with_token_count(docs.withColumn("ids", encode_udf("text")))


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, keeping special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = BytePairCodec.from_file(tokenizer_file)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for batch_slice in text_batch_slices(ids, BATCH_BYTES):
                yield codec.decode(ids[batch_slice])

    return df.withColumn("decoded", decode_udf("ids"))


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return the result of :func:`encode` followed by :func:`decode`, using one Python worker per task instead of two."""
    codec = BytePairCodec.from_file(tokenizer_file)

    @F.arrow_udf("ids binary, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with WordMemo(codec.encode) as word_cache:
            for texts in batches:
                for batch_slice in text_batch_slices(texts, BATCH_BYTES):
                    ids = word_cache.encode(texts[batch_slice])
                    yield pa.StructArray.from_arrays(
                        [ids.cast(pa.binary()), codec.decode(ids)], ["ids", "decoded"]
                    )

    result = round_trip_udf("text")
    return _with_token_count(
        docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
    )


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "n_tokens", (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    )


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: the rank of each mergeable pair of token ids, and the merged id for each rank."""

    pairs: pd.Index
    products: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> "MergeTable":
        """Build a table from (left, right, merged) token ids in rank order."""
        left, right, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        return cls(pd.Index(left << 32 | right), merged_ids.astype(np.int32))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``NO_MERGE`` if it has none."""
        pair_keys = left.astype(np.int64) << 32 | right
        return (
            self.pairs.get_indexer(pair_keys.ravel())
            .astype(np.uint32)
            .reshape(pair_keys.shape)
        )

    def merge(self, byte_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Merge the byte-level ids of the words delimited by ``offsets`` into each word's final token ids."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        merged = np.full(len(byte_ids), -1, np.int32)
        for word_starts, tokens in self._merge_short(byte_ids, starts, lengths):
            merged[word_starts[:, None] + np.arange(tokens.shape[1])] = tokens
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            word_slice = slice(offsets[word_idx], offsets[word_idx + 1])
            merged[word_slice] = self._merge_long(byte_ids[word_slice])
        is_token = merged >= 0
        return to_binary_array(
            merged[is_token].astype(TOKEN_ID_DTYPE),
            lengths_to_offsets(is_token)[offsets] * TOKEN_ID_DTYPE.itemsize,
        )

    def _merge_short(
        self, byte_ids: np.ndarray, word_starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and final token ids of the short words, as one matrix per token count.

        Each word has a row of tokens and a row of ranks for its adjacent pairs. Each step merges the
        lowest-ranked pair in every row and recomputes the two neighbouring ranks. The rows are then one
        token shorter, and the words with that many bytes are added to the matrix.
        """
        starts = np.empty(0, np.int64)
        tokens = np.empty((0, SHORT_WORD_BYTES), np.int32)
        ranks = np.empty((0, SHORT_WORD_BYTES - 1), np.int32)
        for width in range(SHORT_WORD_BYTES, 0, -1):
            new_starts = word_starts[lengths == width]
            new_tokens = byte_ids[new_starts[:, None] + np.arange(width)]
            starts = np.concatenate([starts, new_starts])
            tokens = np.concatenate([tokens, new_tokens])
            if width == 1:
                yield starts, tokens
                return
            ranks = np.concatenate(
                [ranks, self.ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(ranks)), merge_pos]
            can_merge = min_rank != NO_MERGE
            yield starts[~can_merge], tokens[~can_merge]

            starts = starts[can_merge]
            tokens = tokens[can_merge]
            ranks = ranks[can_merge]
            merge_pos = merge_pos[can_merge]
            before_merge = np.arange(width - 1) < merge_pos[:, None]
            tokens = np.where(before_merge, tokens[:, :-1], tokens[:, 1:])
            tokens[np.arange(len(tokens)), merge_pos] = self.products[
                min_rank[can_merge]
            ]
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            for neighbour in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((neighbour >= 0) & (neighbour < width - 2))
                cols = neighbour[rows]
                ranks[rows, cols] = self.ranks(
                    tokens[rows, cols], tokens[rows, cols + 1]
                )

    def _merge_long(self, byte_ids: np.ndarray) -> list[int]:
        """Apply the merges to one long word using a heap. Tokens merged into their left neighbour become -1."""
        length = len(byte_ids)
        tokens = [*byte_ids.tolist(), -1]
        next_pos = list(range(1, length + 2))
        prev_pos = list(range(-1, length))
        ranks = [*self.ranks(byte_ids[:-1], byte_ids[1:]).tolist(), NO_MERGE]
        heap = sorted(zip(ranks, range(length)))
        while heap and heap[0][0] != NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if rank != ranks[pos]:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[right] = (
                int(self.products[rank]),
                -1,
                NO_MERGE,
            )
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos) if pos else (pos,):
                ranks[left] = self._rank_of.get(
                    tokens[left] << 32 | tokens[next_pos[left]], NO_MERGE
                )
                heapq.heappush(heap, (ranks[left], left))
        return tokens[:-1]

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}


@dataclass(frozen=True)
class BytePairCodec:
    """Batch encoder and decoder for a byte-level BPE vocabulary."""

    byte_ids: np.ndarray
    final_byte_ids: np.ndarray
    merges: MergeTable
    spellings: pa.Array
    special_ids: dict[str, int]
    pattern: str

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load a ``tokenizers`` JSON file on the driver. The codec is serialized with the tasks.

        Token ids match those of the ``tokenizers`` library. Unsupported tokenizer settings raise ``ValueError``.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pattern = _get_word_pattern(config)
        model = config["model"]
        vocabulary = model["vocab"]
        alphabet = _byte_alphabet()
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}

        def token_to_bytes(token: str) -> bytes:
            stem = token.removesuffix(word_suffix)
            return stem.translate(char_to_byte).encode("latin-1", "ignore") + b" " * (
                stem != token
            )

        bytes_by_id = {
            token_id: token_to_bytes(token) for token, token_id in vocabulary.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        return cls(
            np.array([vocabulary[char] for char in alphabet], np.int32),
            np.array([vocabulary[char + word_suffix] for char in alphabet], np.int32),
            MergeTable.of(
                [
                    (vocabulary[left], vocabulary[right], vocabulary[left + right])
                    for left, right in pairs
                ]
            ),
            # All out-of-vocabulary ids map to one extra, empty entry at the end.
            pa.array(
                [
                    bytes_by_id.get(token_id, b"")
                    for token_id in range(max(bytes_by_id) + 2)
                ],
                pa.large_binary(),
            ),
            special_ids,
            pattern,
        )

    def encode(self, texts: list[str]) -> pa.Array:
        """Encode each text into token ids."""
        word_lists = self._split(texts)
        words = pa.array(
            list(chain.from_iterable(word_lists)), pa.large_string()
        ).dictionary_encode()
        data, offsets = to_bytes_and_offsets(words.dictionary)
        byte_ids = self.byte_ids[data]
        last_positions = offsets[1:] - 1
        byte_ids[last_positions] = self.final_byte_ids[data[last_positions]]
        ids = self.merges.merge(byte_ids, offsets)
        for token, token_id in self.special_ids.items():
            if (idx := words.dictionary.index(token).as_py()) >= 0:
                encoded_token = pa.array(
                    [np.array(token_id, TOKEN_ID_DTYPE).tobytes()], ids.type
                )
                ids = pa.concat_arrays([ids[:idx], encoded_token, ids[idx + 1 :]])
        return concat_binary_runs(
            ids.take(words.indices),
            lengths_to_offsets(
                np.fromiter(map(len, word_lists), np.int64, len(word_lists))
            ),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each binary value of token ids into text."""
        data, offsets = to_bytes_and_offsets(ids)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError(f"Ids must take {TOKEN_ID_DTYPE.itemsize} bytes each.")
        token_ids = np.minimum(data.view(TOKEN_ID_DTYPE), len(self.spellings) - 1)
        text_bytes = concat_binary_runs(
            self.spellings.take(token_ids), offsets // TOKEN_ID_DTYPE.itemsize
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def _split(self, texts: list[str]) -> list[list[str]]:
        """Split each text into words. A special token is its own word, and pattern matching never crosses it."""
        combined_text = "".join(texts)
        special_tokens = sorted(
            (token for token in self.special_ids if token in combined_text),
            key=len,
            reverse=True,
        )
        if not special_tokens:
            return self._split_ordinary(texts)
        sections = list(
            map(
                re.compile(f"({'|'.join(map(re.escape, special_tokens))})").split, texts
            )
        )
        ordinary_words = iter(
            self._split_ordinary([part for parts in sections for part in parts[::2]])
        )
        return [
            [
                word
                for i, part in enumerate(parts)
                for word in ([part] if i % 2 else next(ordinary_words))
            ]
            for parts in sections
        ]

    def _split_ordinary(self, texts: list[str]) -> list[list[str]]:
        if self.pattern == BARE_WORD_PATTERN:
            normalize = normalizers.Sequence(
                [normalizers.NFC(), normalizers.Lowercase()]
            ).normalize_str
            texts = [
                text.lower() if text.isascii() else normalize(text) for text in texts
            ]
        return list(
            map(_compile_pattern_for_text(self.pattern, "".join(texts)).findall, texts)
        )


def _compile_pattern_for_text(pattern: str, text: str) -> re.Pattern:
    """Compile the pattern, expanding each character class to the characters ``tokenizers`` matches in this text.

    Regex engines support different Unicode versions, so they can disagree on whether a newer character is a letter.
    """
    alphabet = "".join(sorted({*text, "a", "0", " "}))

    def expand_char_class(match: re.Match) -> str:
        runs = Split(Regex(match[0] + "+"), "removed", invert=True).pre_tokenize_str(
            alphabet
        )
        return re.escape("".join(run for run, _ in runs))

    return re.compile(re.sub(r"\\p\{[LN]\}|\\s", expand_char_class, pattern))


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if printable and not a space, else one from U+0100 onward."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(256)
    ]


def _get_word_pattern(config: dict) -> str:
    """Return the tokenizer's pre-tokenization pattern, or raise ``ValueError`` if its config is unsupported."""
    model = config["model"]
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    unsupported_options = [
        byte_level.get("add_prefix_space"),
        *map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"]),
        *[
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ],
        *[
            normalizer and (token["normalized"] or token["content"].isalnum())
            for token in config["added_tokens"]
        ],
    ]
    if (
        model["type"] == "BPE"
        and byte_level.get("type") == "ByteLevel"
        and not any(unsupported_options)
    ):
        steps = (normalizer, splits, byte_level.get("use_regex", True))
        if steps == (None, [], True):
            return SPACED_WORD_PATTERN
        if steps == (
            {"type": "Sequence", "normalizers": BARE_NORMALIZERS},
            [BARE_SPLIT],
            False,
        ):
            return BARE_WORD_PATTERN
    raise ValueError(
        "Only byte-level BPE with one of the two usual word patterns is supported."
    )
