"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.llm.arrays import rebatch_by_key
from scorecast.operators.joins import join_lookup
from scorecast.sources.scratch import materialize

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_BATCH = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge with a ``component_id``, the smallest node in its component.

    ``edges`` point from a ``node`` to a smaller ``parent``. Each iteration partitions the edges by node, replaces
    each task's edges with star graphs, and redirects every edge to its parent's smallest parent (pointer jumping).
    The edge count never grows, path lengths halve, and a parent's many children are never gathered in one task.
    """
    while True:
        partitioned_edges = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize(
            partitioned_edges.mapInArrow(_build_local_star_edges, EDGE_SCHEMA), "links"
        )
        # A node has converged if it has one parent and no children, or no parent. Each parent gets a self-loop.
        candidates = edges.unionByName(
            edges.select(F.col("parent").alias("node"), "parent")
        )
        labels = candidates.groupBy("node").agg(
            F.min("parent").alias("component_id"), F.max("parent").alias("rival")
        )
        labels = materialize(labels, "labels")
        if labels.filter(F.col("component_id") != F.col("rival")).isEmpty():
            return labels.drop("rival")
        parent_labels = labels.select(F.col("node").alias("parent"), "component_id")
        edges = join_lookup(edges, parent_labels, ["parent"], "inner").select(
            "node", F.col("component_id").alias("parent")
        )


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the pairs to a minimal edge set that links each node to the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = nodes[
        union_sets(np.arange(len(nodes)), indices[: len(left)], indices[len(left) :])
    ]
    return pa.record_batch(
        {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair. ``roots`` and the result map each element to the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _build_local_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node", EDGES_PER_BATCH):
        yield build_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())
