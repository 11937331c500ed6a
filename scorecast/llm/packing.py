"""Bin-pack tokenized documents into training sequences, splitting only documents longer than one sequence."""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    expand_ranges,
    lengths_to_offsets,
    text_batch_slices,
)
from scorecast.llm.bin_search import best_fit_decreasing, consolidate_bins
from scorecast.llm.bpe import BytePairCodec
from scorecast.llm.tokenizing import TOKEN_ID_DTYPE, BATCH_BYTES, WordMemo
from scorecast.sources.scratch import materialize

CAPACITY = 2048
# Target pieces per hash shard. Shards are packed independently, and each leaves about one sequence partly filled.
PIECES_PER_SHARD = 50_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (see ``tokenizing.TOKEN_ID_DTYPE``). A null or empty text yields one piece containing only the EOS token. Rows
    are processed independently, including duplicates and rows with a null ``doc_id``.
    """
    codec = BytePairCodec.from_file(tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with WordMemo(codec.encode) as memo:
            for batch in batches:
                for batch_slice in text_batch_slices(batch["text"], BATCH_BYTES):
                    yield _build_piece_batch(
                        batch["doc_id"][batch_slice],
                        memo.encode(batch["text"][batch_slice]),
                        capacity,
                        eos_token_id,
                    )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        tokenize_batches, PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece from :func:`tokenize_and_split` a ``sequence_id`` and an ``offset``, contiguous from 0.

    Bin packing uses only the lengths (see ``bin_search``); other columns are joined back afterwards. Ties in
    length are broken by ``doc_id`` and ``piece``, so the result does not depend on input partitioning or row
    order. Duplicate rows each get their own slot.
    """
    indexed = pieces.select(
        F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")
    )
    indexed = materialize(indexed, "pieces")
    num_shards = max(1, math.ceil(indexed.count() / pieces_per_shard))
    lengths = indexed.select("number", "row.doc_id", "row.piece", "row.length")
    sharded = lengths.withColumn(
        "shard",
        F.pmod(F.xxhash64(F.coalesce("doc_id", "number"), "piece"), F.lit(num_shards)),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _places(shard, capacity)

    assignments = sharded.groupBy("shard").applyInArrow(
        pack_shard, "number long, sequence_id long, offset long"
    )
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        indexed.join(assignments, "number")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and ``length``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.sum("length").alias("length"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: pa.Array, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    data, byte_offsets = to_bytes_and_offsets(token_ids)
    doc_ends = byte_offsets[1:] // TOKEN_ID_DTYPE.itemsize
    doc_lengths = np.diff(doc_ends, prepend=0) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(capacity, doc_lengths[doc_indices] - piece_indices * capacity)
    pieces = to_binary_array(
        np.insert(data.view(TOKEN_ID_DTYPE), doc_ends, eos_token_id),
        lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize,
    )
    return pa.record_batch(
        [
            doc_ids.take(doc_indices),
            piece_indices.astype(np.int32),
            piece_indices * capacity,
            lengths,
            pieces.cast(pa.binary()),
        ],
        ["doc_id", "piece", "start", "length", "ids"],
    )


def _places(shard: pa.Table, capacity: int) -> pa.Table:
    """Bin-pack a shard's piece lengths, then assign each piece to a slot of matching length."""
    shard = shard.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece", "number")]
    )
    lengths = shard["length"].to_pylist()
    if not 0 < lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"Pieces must hold between 1 and {capacity} ids.")
    bins = consolidate_bins(best_fit_decreasing(lengths, capacity), capacity)
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    slots_per_bin = np.fromiter(map(len, bins), np.int64)
    slot_starts = lengths_to_offsets(slot_lengths)[:-1]
    offsets = slot_starts - np.repeat(
        slot_starts[lengths_to_offsets(slots_per_bin)[:-1]], slots_per_bin
    )
    sequence_ids = (shard["shard"][0].as_py() << 32) + np.repeat(
        np.arange(len(bins)), slots_per_bin
    )
    order = np.argsort(slot_lengths, kind="stable")
    return pa.table(
        {
            "number": shard["number"],
            "sequence_id": sequence_ids[order],
            "offset": offsets[order],
        }
    )
