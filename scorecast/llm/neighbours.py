"""Approximate nearest neighbour search by cosine similarity, using a distributed inverted multi-index."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorecast.frames import create_local_dataframe
from scorecast.llm.arrays import expand_ranges, lengths_to_offsets, run_bounds
from scorecast.llm.multi_index import Quantizer, select_cells_to_probe, l2_norms
from scorecast.operators.joins import join_lookup
from scorecast.sources.scratch import materialize

NEIGHBOURS = 5
# Limit per subvector. Only the cell sizes, at most about a million values, are collected and sent to the tasks.
MAX_CENTROIDS = 1024
CELL_ROWS = 8
# Each task reranks a block of queries against a shard of consecutive cells. An oversized cell spans several shards.
MIN_SHARD_ROWS, MAX_SHARD_ROWS = 1024, 8192
QUERIES_PER_BLOCK = 512
SCORED_SCHEMA = "query_id long, vec_id long, cell int, score double"
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their cells, and the number of ``candidates`` per query needed for the target recall."""

    entries: DataFrame
    quantizer: Quantizer
    cell_sizes: np.ndarray
    neighbours: int
    candidates: int
    probe_recall: float


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank`` (one-based), ``vec_id`` and the exact cosine similarity ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Self-matches are excluded, and ties go to the smaller id.
    Rows without an id are dropped, as are vectors that are null or zero, contain a null or non-finite value, or
    differ from the most common dimension. Rows that share an id are deduplicated to the smallest vector.
    """
    index = build_index(vectors, k)
    return (
        search(index, queries)
        if index
        else create_local_dataframe(vectors.sparkSession, [], RESULT_SCHEMA)
    )


def build_index(
    vectors: DataFrame,
    k: int = NEIGHBOURS,
    recall: float = 0.96,
    sample_rows: int = 16_384,
    probe_rows: int = 256,
    min_candidates: int = 1000,
    seed: int = 0,
) -> VectorIndex | None:
    """Index all valid vectors, or return None if there are none.

    Centroids are fitted on about ``sample_rows`` vectors. The exact neighbours of ``probe_rows`` of those
    are found by brute force, and the search depth is calibrated to reach the target ``recall`` on them.
    """
    valid_vectors = materialize(_filter_valid_vectors(vectors), "vectors")
    dimension_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
    most_common = dimension_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return None
    dimension, count = most_common
    valid_vectors = valid_vectors.filter(F.size("vector") == dimension)
    hashed = valid_vectors.withColumn(
        "draw", F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(count))
    )
    sample = hashed.filter(F.col("draw") < sample_rows).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("vec_id", "ascending")])
    quantizer = Quantizer.fit(
        _to_matrix(sample),
        min(MAX_CENTROIDS, math.ceil(math.sqrt(count / CELL_ROWS))),
        seed,
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_query_blocks(batches):
            yield batch.append_column(
                "cell", pa.array(quantizer.cells(_to_matrix(batch)))
            )

    entries = materialize(
        valid_vectors.mapInArrow(
            assign_cells, "vec_id long, vector array<double>, cell int"
        ),
        "index",
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(quantizer.cell_count, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    depths = _compute_search_depths(
        entries, quantizer, cell_sizes, sample[:probe_rows], k
    )
    num_candidates = max(
        min_candidates, k + 1, int(np.quantile(depths, recall, method="higher"))
    )
    return VectorIndex(
        entries,
        quantizer,
        cell_sizes,
        k,
        num_candidates,
        float(np.mean(depths <= num_candidates)),
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    shard_rows: int | None = None,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Route each query to the shards that hold its nearest cells, and rerank those cells' entries by exact score.

    Unless ``shard_rows`` is given, a small index uses smaller shards for parallelism. This does not affect results.
    """
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_rows = shard_rows or int(
        np.clip(
            index.cell_sizes.sum() // num_partitions, MIN_SHARD_ROWS, MAX_SHARD_ROWS
        )
    )
    dimension = index.quantizer.first.shape[1] + index.quantizer.second.shape[1]
    # Queries are small but expensive to route, so their partitions must not be coalesced by size.
    partitioned_queries = (
        _filter_valid_vectors(queries)
        .filter(F.size("vector") == dimension)
        .repartition(num_partitions, F.xxhash64("vec_id"))
    )
    routed_queries = materialize(
        _route_queries_to_shards(partitioned_queries, index, shard_rows), "visits"
    )
    block_counts = materialize(
        routed_queries.groupBy("shard").agg(
            F.ceil(F.count("*") / block_queries).alias("blocks")
        ),
        "loads",
    )
    query_blocks = join_lookup(
        routed_queries, block_counts, ["shard"], "inner"
    ).withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks"))
    shard_replicas = join_lookup(
        _assign_shards(index, shard_rows), block_counts, ["shard"], "inner"
    ).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    k = index.neighbours

    def rerank(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _rerank(block, shard, k)

    cogrouped = (
        query_blocks.drop("blocks")
        .groupBy("shard", "block")
        .cogroup(shard_replicas.drop("blocks").groupBy("shard", "block"))
    )
    return _select_top_k(cogrouped.applyInArrow(rerank, SCORED_SCHEMA), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_vectors = typed_vectors.filter(
        F.col("vec_id").isNotNull()
        & squared_norm.between(math.ulp(0), np.finfo(float).max)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _select_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored.withColumn("rank", rank).filter(F.col("rank") <= k)


def _compute_search_depths(
    entries: DataFrame,
    quantizer: Quantizer,
    cell_sizes: np.ndarray,
    probes: pa.Table,
    k: int,
) -> np.ndarray:
    """Return the candidate count needed to reach the cell of each exact neighbour of each probe query."""
    ids = probes["vec_id"].to_pylist()
    vectors = _to_matrix(probes)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest(
                ids, vectors, batch, [slice(None)] * len(ids), k
            ).to_batches()

    distances = dict(zip(ids, zip(*quantizer.distances(vectors))))
    depths = []
    for neighbour in _select_top_k(
        entries.mapInArrow(search_brute_force, SCORED_SCHEMA), k
    ).collect():
        cell_dists = np.add.outer(*distances[neighbour.query_id]).ravel()
        depths.append(
            cell_sizes[cell_dists <= cell_dists[neighbour.cell]].sum()
            - cell_sizes[neighbour.cell]
            + 1
        )
    return np.array(depths or [1])


def _assign_shards(index: VectorIndex, shard_rows: int) -> DataFrame:
    """Assign each entry a ``shard`` by laying cells out contiguously and hashing it to an offset within its cell."""
    cells = np.flatnonzero(index.cell_sizes)
    layout = pa.table(
        {
            "cell": cells,
            "begin": lengths_to_offsets(index.cell_sizes)[cells],
            "size": index.cell_sizes[cells],
        }
    )
    joined = index.entries.join(
        F.broadcast(index.entries.sparkSession.createDataFrame(layout)), "cell"
    )
    shard = F.floor(
        (F.col("begin") + F.pmod(F.xxhash64("vec_id"), "size")) / shard_rows
    )
    return joined.select(shard.alias("shard"), "vec_id", "vector", "cell")


def _route_queries_to_shards(
    queries: DataFrame, index: VectorIndex, shard_rows: int
) -> DataFrame:
    """Return one row per query and target ``shard``, with the ``cells`` to probe in that shard."""
    quantizer = index.quantizer
    cell_sizes = index.cell_sizes
    num_candidates = index.candidates

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = cell_sizes.tolist()
        cell_offsets = lengths_to_offsets(cell_sizes)
        for batch in _iter_query_blocks(batches):
            for row, (first_dists, second_dists) in enumerate(
                zip(*quantizer.distances(_to_matrix(batch)))
            ):
                cells = select_cells_to_probe(
                    first_dists, second_dists, sizes, num_candidates
                )
                first_shards = cell_offsets[cells] // shard_rows
                shard_counts = (
                    (cell_offsets[cells + 1] - 1) // shard_rows - first_shards + 1
                )
                shards = expand_ranges(first_shards, shard_counts)
                bounds = run_bounds(shards)
                query_rows = batch.take(np.full(len(bounds) - 1, row))
                columns = [
                    *query_rows.columns,
                    shards[bounds[:-1]],
                    pa.ListArray.from_arrays(bounds, np.repeat(cells, shard_counts)),
                ]
                yield pa.record_batch(columns, ["query_id", "vector", "shard", "cells"])

    return queries.mapInArrow(
        route, "query_id long, vector array<double>, shard long, cells array<int>"
    )


def _rerank(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("cell")
    cells = shard["cell"].to_numpy()

    def find_candidate_rows(probed_cells: pa.ListScalar) -> np.ndarray:
        starts, stops = (
            np.searchsorted(cells, probed_cells.values.to_numpy(), side)
            for side in ("left", "right")
        )
        return expand_ranges(starts, stops - starts)

    query_ids = block["query_id"].to_pylist() if len(shard) else []
    return _find_nearest(
        query_ids, _to_matrix(block), shard, map(find_candidate_rows, block["cells"]), k
    )


def _find_nearest(
    query_ids: list[int],
    queries: np.ndarray,
    entries: pa.Table,
    candidate_rows: Iterable,
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` candidate entries. Equal vectors get bitwise-identical scores."""
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries)
    all_rows = np.arange(len(entries))
    norms = l2_norms(vectors)
    result_query_ids = []
    result_rows = []
    result_scores = []
    for query_id, query, query_norm, rows in zip(
        query_ids, queries, l2_norms(queries), candidate_rows
    ):
        scores = np.einsum("ij,j->i", vectors[rows], query) / (norms[rows] * query_norm)
        is_not_self = ids[rows] != query_id
        rows = all_rows[rows][is_not_self]
        scores = scores[is_not_self]
        if len(rows) > k:
            is_top_k = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[is_top_k], scores[is_top_k]
        order = np.lexsort((ids[rows], -scores))[:k]
        result_query_ids += [query_id] * len(order)
        result_rows += rows[order].tolist()
        result_scores += scores[order].tolist()
    columns = [
        np.array(result_query_ids, np.int64),
        ids[result_rows],
        entries["cell"].to_numpy()[result_rows],
        np.array(result_scores, float),
    ]
    return pa.table(columns, ["query_id", "vec_id", "cell", "score"])


def _iter_query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, QUERIES_PER_BLOCK)
        for batch in batches
        for start in range(0, len(batch), QUERIES_PER_BLOCK)
    )


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(table["vector"]).to_numpy()
    return values.reshape(len(table), len(values) // max(1, len(table)))
