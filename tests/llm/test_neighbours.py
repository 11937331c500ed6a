import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from scorecast.frames import create_local_dataframe
from scorecast.llm import queries
from scorecast.llm.multi_index import cells_by_distance
from scorecast.llm.neighbours import build_index, nearest_neighbours, search
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import with_clashing_columns

VECTORS = "vec_id long, embedding array<double>"


def compute_recall(
    result_rows: list[tuple],
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
) -> float:
    """Return recall@5, asserting that results have exact cosine scores, are sorted and exclude self-matches."""
    unit_vectors = dict(
        zip(ids, vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    )
    matrix = np.stack(list(unit_vectors.values()))
    results = defaultdict(list)
    hits = 0
    for query_id, rank, vec_id, score in sorted(result_rows):
        assert vec_id != query_id and score == pytest.approx(
            unit_vectors[query_id] @ unit_vectors[vec_id], abs=1e-12
        )
        results[query_id].append((-score, vec_id))
        assert rank == len(results[query_id])
    assert sorted(results) == sorted(query_ids)
    for query_id, neighbours in results.items():
        assert len(neighbours) == 5 and neighbours == sorted(set(neighbours))
        fifth_best_score = np.sort((matrix @ unit_vectors[query_id])[ids != query_id])[
            -5
        ]
        hits += sum(-score >= fifth_best_score - 1e-12 for score, _ in neighbours)
    return hits / (5 * len(results))


def test_cells_are_sorted_by_ascending_total_distance():
    rng = np.random.default_rng(0)
    first_distances = rng.integers(0, 9, 7).astype(float)
    second_distances = rng.random(5)
    cells = list(cells_by_distance(first_distances, second_distances))
    assert (
        sorted(cells) == list(range(35))
        and (
            np.diff(np.add.outer(first_distances, second_distances).ravel()[cells]) >= 0
        ).all()
    )


def test_query_recall_is_at_least_90_percent(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    result_rows = collect_rows(queries.nearest_embeddings(spark, f"{data_root}/sf0.1"))
    assert compute_recall(result_rows, ids, vectors, ids[ids % 50 == 0]) >= 0.9


def test_clustered_data_needs_few_candidates_and_sharding_skewed_cell_preserves_recall(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(80, 15))[rng.integers(0, 80, 3000)] + 0.1 * rng.normal(
        size=(3000, 15)
    )
    vectors[::3] = rng.normal(size=15)
    vectors_df = create_local_dataframe(spark, enumerate(vectors.tolist()), VECTORS)
    index = build_index(vectors_df, sample_rows=1000, min_candidates=10)
    assert (
        index.candidates < 300
        and index.probe_recall >= 0.96
        and index.cell_sizes.sum() == 3000
    )
    result_rows = collect_rows(
        search(
            index,
            vectors_df.filter("vec_id % 20 = 0"),
            shard_rows=300,
            block_queries=20,
        )
    )
    assert (
        compute_recall(result_rows, np.arange(3000), vectors, np.arange(0, 3000, 20))
        >= 0.9
    )
    assert [
        vec_id for query_id, _, vec_id, _ in sorted(result_rows) if query_id == 60
    ] == [0, 3, 6, 9, 12]


def test_ignores_invalid_vectors(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [0.0, 2.0]),
        (1, [0.0, -3.0]),
        (3, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += enumerate(
        [
            None,
            [],
            [0.0, 0.0],
            [1.0, None],
            [math.nan, 1.0],
            [math.inf, 1.0],
            [1.0, 0.0, 0.0],
        ],
        10,
    )
    vectors_df = with_clashing_columns(
        create_local_dataframe(spark, rows, VECTORS), "score", "rank"
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)")
    )
    assert_same_rows(result_df, [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 3, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0, 2.0]), (2, [1.0, 3.0])]])
def test_returns_no_rows_without_vectors_candidates_or_queries(spark, rows):
    vectors_df = create_local_dataframe(spark, rows, VECTORS)
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 0"))
    assert result_df.collect() == [] and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
