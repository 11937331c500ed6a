"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorecast.llm.arrays import run_bounds, rebatch_by_key
from scorecast.llm.bit_slices import BITS, unpack_bits, find_hamming_pairs, pack_bits
from scorecast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    union_sets,
)
from scorecast.llm.corpus import select_texts_with_id
from scorecast.llm.shingles import shingle_hashes
from scorecast.operators.joins import join_lookup
from scorecast.sources.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 3
# Buckets with more distinct fingerprints are split into tiles of this size. Each pair of tiles is compared in a task.
TILE_ROWS = 4096
ROWS_PER_BATCH = 1 << 16


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the smallest id in its component.

    Documents are linked if the Hamming distance between their fingerprints is at most ``radius``; no such link
    is missed. Fingerprints are deduplicated before the search. Null, empty and blank texts have fingerprint zero
    and are linked like any other. Rows with a null id are dropped. Duplicate rows are preserved.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "distinct-fingerprints",
    )
    components = connected_components(
        _build_spanning_edges(
            _assign_cells(distinct_fingerprints, radius, tile_rows), radius
        )
    )
    labels = distinct_fingerprints.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id")
    )
    return join_lookup(fingerprints, labels, ["fingerprint"], "inner")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` component, with all its columns.

    If several rows share that id, keep the one whose text sorts first.
    """
    id_stats = find_near_duplicates(docs, shingle_words, radius).groupBy("doc_id")
    id_stats = id_stats.agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads"),
        F.count("*").alias("rows"),
    )
    duplicate_ids = materialize(
        id_stats.filter(~F.col("leads") | (F.col("rows") > 1)), "near-copies"
    )
    retained_docs = docs.filter(F.col("doc_id").isNotNull()).join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    tied_ids = duplicate_ids.filter("leads")
    if tied_ids.isEmpty():
        return retained_docs
    tied_docs = docs.join(tied_ids, docs["doc_id"] == tied_ids["doc_id"], "left_semi")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    first_rows = tied_docs.select(
        F.struct("*").alias("row"), row_number.alias("place")
    ).filter(F.col("place") == 1)
    return retained_docs.union(first_rows.select("row.*"))


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``. A bit is set if it is set in over half of the text's shingle hashes."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        simhashes = [
            _majority_vote_bits(shingle_hashes(text.as_py(), shingle_words))
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(np.array(simhashes, np.uint64).view(np.int64))

    return select_texts_with_id(docs).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def bucket_masks(radius: int) -> list[int]:
    """Return bit masks, as signed longs, such that two fingerprints within the radius match under at least one.

    At least two of the ``radius + 2`` bit fields must be identical. Radius 3 gives ten masks of 25 or 26 bits, so
    with thirty billion fingerprints each bucket holds a few hundred, or only a few bit-sliced blocks.
    """
    bounds = [BITS * i // (radius + 2) for i in range(radius + 3)]
    field_masks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    return (
        np.array(
            [left | right for left, right in combinations(field_masks, 2)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _majority_vote_bits(hashes: np.ndarray) -> np.uint64:
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), ROWS_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + ROWS_PER_BATCH]).sum(
            axis=0, dtype=np.int32
        )
    return pack_bits(2 * bit_counts > len(hashes))[0]


def _assign_cells(
    distinct_fingerprints: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Replicate fingerprints into cells of bounded size, so that any two within the radius share a ``cell``."""
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for mask in bucket_masks(radius)
    ]
    bucketed = distinct_fingerprints.withColumn(
        "bucket", F.explode(F.array(*bucket_keys))
    )
    tile_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    skewed_buckets = materialize(
        tile_counts.filter(F.col("tiles") > 1), "crowded-buckets"
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    tile = F.pmod(F.xxhash64("fingerprint"), num_tiles)
    replicated = join_lookup(bucketed, skewed_buckets, ["bucket"]).withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    cell = F.xxhash64("bucket", F.least(tile, "other"), F.greatest(tile, "other"))
    return replicated.select(cell.alias("cell"), "fingerprint", "node")


def _build_spanning_edges(cells: DataFrame, radius: int) -> DataFrame:
    """Build a spanning forest of the near-duplicate pairs in each batch of cells, to avoid shuffling every pair."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell", ROWS_PER_BATCH):
            bounds = run_bounds(batch["cell"].to_numpy())
            nodes = batch["node"].to_numpy()
            cell_ends = np.repeat(bounds[1:], np.diff(bounds))
            roots = np.arange(len(nodes))
            for left, right in find_hamming_pairs(
                batch["fingerprint"].to_numpy().view(np.uint64), cell_ends, radius
            ):
                roots = union_sets(roots, left, right)
            is_non_root = nodes != nodes[roots]
            yield build_star_edges(nodes[is_non_root], nodes[roots[is_non_root]])

    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(build_edges, EDGE_SCHEMA)
    )
