"""Vectorized NumPy kernels that run on executors, one Arrow batch at a time.

Each replaces hundreds of per-row SQL expression evaluations with a few array operations. The kernels
are pickled by value, so executors need NumPy and PyArrow but not this package.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CODE_POINT_BITS = 21
PAIRS_PER_BATCH = 1 << 18


def as_matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Stack double columns into a matrix with one row per column. Nulls become NaN."""
    return np.stack(
        [batch.column(name).to_numpy(zero_copy_only=False) for name in columns]
    )


def group_indices_by_label(labels: pa.Array) -> dict:
    """Map each label to its row indices."""
    encoded = labels.dictionary_encode()
    codes = encoded.indices.to_numpy()
    return {
        label: np.flatnonzero(codes == code)
        for code, label in enumerate(encoded.dictionary.to_pylist())
    }


def character_entropy(texts: pa.Array) -> pa.Array:
    """Compute the Shannon entropy, in bits, of each text's code points."""
    filled = texts.fill_null("")
    lengths = pc.utf8_length(filled).to_numpy()
    code_points = np.frombuffer(
        "".join(filled.to_numpy(zero_copy_only=False)).encode("utf-32-le"), dtype="<u4"
    )
    row_ids = np.repeat(np.arange(len(texts), dtype=np.int64), lengths)
    row_char_keys, counts = np.unique(
        row_ids << CODE_POINT_BITS | code_points, return_counts=True
    )
    key_row_ids = row_char_keys >> CODE_POINT_BITS
    probs = counts / lengths[key_row_ids]
    entropy = np.bincount(
        key_row_ids, weights=-probs * np.log2(probs), minlength=len(texts)
    )
    return pa.array(
        entropy, pa.float64(), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )


def number_words(pairs: pa.Table) -> pa.Table:
    """Convert a tile of word pairs to adjacency lists: each word's index (``slot``) and higher-indexed ``partners``."""
    tokens = pc.unique(
        pa.chunked_array([*pairs["low"].chunks, *pairs["high"].chunks])
    ).sort()
    low, high = (
        pc.index_in(pairs[side], tokens).to_numpy() for side in ("low", "high")
    )
    order = np.lexsort((high, low))
    offsets = np.searchsorted(low[order], np.arange(len(tokens) + 1)).astype(np.int32)
    return pa.table(
        {
            "tile": pa.repeat(pairs["tile"][0], len(tokens)),
            "slot": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
            "partners": pa.ListArray.from_arrays(offsets, high[order]),
            "counts": pa.ListArray.from_arrays(
                offsets, pairs["count"].to_numpy()[order]
            ),
        }
    )


def skip_gram_pulls(pairs: pa.Table, words: pa.Table) -> pa.Table:
    """Compute each word's positive-pair gradient (``pull``) in a tile, weighting contexts by prediction error."""
    words = words.sort_by("place")
    vectors, contexts = (
        pc.list_flatten(words[name]).to_numpy().reshape(len(words), -1)
        for name in ("own", "context")
    )
    low = np.repeat(
        pairs["slot"].to_numpy(), pc.list_value_length(pairs["partners"]).to_numpy()
    )
    high, counts = (
        pc.list_flatten(pairs[name]).to_numpy() for name in ("partners", "counts")
    )
    grads = np.zeros_like(vectors)
    for start in range(0, len(counts), PAIRS_PER_BATCH):
        batch = slice(start, start + PAIRS_PER_BATCH)
        for word_ids, context_ids in (
            (low[batch], high[batch]),
            (high[batch], low[batch]),
        ):
            batch_contexts = contexts[context_ids]
            weights = (
                counts[batch]
                * (
                    1
                    - np.tanh(
                        np.einsum("ij,ij->i", vectors[word_ids], batch_contexts) / 2
                    )
                )
                / 2
            )
            for dim, components in enumerate(batch_contexts.T):
                grads[:, dim] += np.bincount(word_ids, weights * components, len(words))
    return pa.table({"token": words["token"], "pull": _to_list_array(grads)})


def skip_gram_step(
    embeddings: pa.ListArray,
    grads: pa.ListArray,
    pair_counts: pa.Array,
    noise: np.ndarray,
    probs: np.ndarray,
    ridge: float,
) -> pa.ListArray:
    """Apply a Newton step to each word vector, towards its positive contexts and away from equally many negatives.

    All words share the Hessian of the objective at zero, scaled by each word's pair count.
    """
    vector_size = noise.shape[1]
    counts = pair_counts.to_numpy()[:, None]
    vectors, pos_grads = (
        array.flatten().to_numpy().reshape(-1, vector_size)
        for array in (embeddings, grads)
    )
    weighted_noise = noise * probs[:, None]
    neg_grads = (
        np.tanh(vectors @ noise.T / 2) @ weighted_noise + weighted_noise.sum(axis=0)
    ) / 2
    eigvals, eigvecs = np.linalg.eigh(noise.T @ weighted_noise / 2)
    updated = (
        vectors
        + (pos_grads - counts * neg_grads - ridge * vectors)
        @ eigvecs
        / (counts * eigvals + ridge)
        @ eigvecs.T
    )
    return _to_list_array(updated)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def compute_moments(values: np.ndarray, levels: np.ndarray, level_count: int) -> tuple:
    """Compute the count, means and centred cross products of complete rows, including a one-hot encoded category.

    The indicator columns are never materialized: an indicator's products are the centred sums over its level's rows.
    Level ``level_count`` means all indicators are zero. Subtracting the first row before summing
    preserves precision for large values and makes the products of a constant column exactly zero.
    """
    count = values.shape[1]
    shifted = values - values[:, :1]
    offsets = shifted.mean(axis=1)
    centred = shifted - offsets[:, None]
    level_freqs = np.bincount(levels, minlength=level_count + 1)[:level_count] / count
    level_sums = np.stack(
        [
            np.bincount(levels, column, level_count + 1)[:level_count]
            for column in centred
        ],
        axis=1,
    )
    return (
        count,
        np.concatenate([values[:, 0] + offsets, level_freqs]),
        np.vstack([centred @ centred.T, level_sums]),
    )


def merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge two partial results of :func:`compute_moments` (Chan, Golub and LeVeque, 1979)."""
    (left_count, left_mean, left_products), (
        right_count,
        right_mean,
        right_products,
    ) = (left, right)
    weight = right_count / max(left_count + right_count, 1)
    delta = right_mean - left_mean
    correction = np.outer(delta, delta[: left_products.shape[1]]) * left_count * weight
    return (
        left_count + right_count,
        left_mean + delta * weight,
        left_products + right_products + correction,
    )


def compute_pairwise_moments(values: np.ndarray) -> np.ndarray:
    """Compute counts, means, centred sums of squares and cross products over pairwise-complete rows.

    Entry ``[i, j]`` of each matrix describes column ``i`` over the rows where ``j`` is also present. To preserve
    precision for large values, means are stored as two matrices: an origin taken from the data and an offset
    from it. Columns with the same null mask are processed together.
    """
    not_null = ~np.isnan(values)
    columns_by_mask: dict[bytes, list[int]] = {}
    for column, mask in enumerate(not_null):
        columns_by_mask.setdefault(mask.tobytes(), []).append(column)
    result = np.zeros((5, len(values), len(values)))
    for columns in columns_by_mask.values():
        pair_mask = not_null & not_null[columns[0]]
        counts = pair_mask.sum(axis=1, keepdims=True)
        origins = np.where(
            counts > 0,
            np.take_along_axis(values, pair_mask.argmax(axis=1, keepdims=True), axis=1),
            0.0,
        )
        centred = np.where(pair_mask, values - origins, 0.0)
        offsets = centred.sum(axis=1, keepdims=True) / np.maximum(counts, 1)
        np.subtract(centred, offsets, out=centred, where=pair_mask)
        squares = np.einsum("ij,ij->i", centred, centred)[:, None]
        for matrix, statistic in zip(
            result, (counts, origins, offsets, squares, centred @ centred[columns].T)
        ):
            matrix[:, columns] = statistic
    return result


def merge_pairwise_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two partial results of :func:`compute_pairwise_moments`."""
    left_counts, left_origins, left_offsets, left_squares, left_products = left
    right_counts, right_origins, right_offsets, right_squares, right_products = right
    origins = np.where(left_counts > 0, left_origins, right_origins)
    weights = right_counts / np.maximum(left_counts + right_counts, 1)
    deltas = (right_origins - origins) + (right_offsets - left_offsets)
    weighted_deltas = deltas * left_counts * weights
    squares = left_squares + right_squares + weighted_deltas * deltas
    products = left_products + right_products + weighted_deltas * deltas.T
    return np.stack(
        [
            left_counts + right_counts,
            origins,
            left_offsets + deltas * weights,
            squares,
            products,
        ]
    )


def predict_by_tree_level(
    vectors: pa.ListArray,
    features: np.ndarray,
    thresholds: np.ndarray,
    values: np.ndarray,
) -> pa.ListArray:
    """For each feature vector and depth, sum the ``values`` of the visited nodes across all trees.

    Each matrix has one row per tree. The root is node 1, and the children of node ``n`` are ``2n`` and ``2n + 1``.
    """
    flat_vectors = vectors.flatten().to_numpy()
    offsets = vectors.offsets.to_numpy()
    starts = offsets[:-1] - offsets[0]
    totals = np.zeros((values.shape[1].bit_length() - 1, len(vectors)))
    for feature, threshold, value in zip(features, thresholds, values):
        nodes = np.ones(len(vectors), np.int64)
        for level_totals in totals:
            level_totals += value[nodes]
            nodes = (
                2 * nodes
                + 1
                - (flat_vectors[starts + feature[nodes]] <= threshold[nodes])
            )
    return _to_list_array(totals.T)
