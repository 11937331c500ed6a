"""Tests for the linear model and PCA with a high-cardinality subreddit column."""

import json

import numpy as np
import pandas as pd
import pytest
from scorecast.functions import kernels
from scorecast.models.components import Components
from scorecast.models.moments import Moments
from scorecast.operators.categories import Vocabulary
from scorecast.queries import models
from tests import brute_force
from tests.helpers import assert_same_rows
from tests.sample_data import make_posts, odd_tables, write_folder

SUBREDDIT_COUNT = 12_000
# Every post has a subreddit, but only the first 200 have a score, which keeps the brute-force model small.
TRAIN = [
    {
        **post,
        "subreddit": f"b{i % SUBREDDIT_COUNT}",
        "score": post["score"] if i < 200 else None,
    }
    for i, post in enumerate(make_posts(SUBREDDIT_COUNT, 0))
]
TEST = [{**post, "subreddit": f"b{i**3}"} for i, post in enumerate(make_posts(20, 1))]
TABLES = {**odd_tables(), "posts_train": TRAIN, "posts_test": TEST}
SUBREDDIT_INDEXES = {
    name: index for index, name in enumerate(brute_force.subreddits(TRAIN))
}


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("wide"), TABLES)


def expected_flags(post: dict) -> str:
    return "".join("01"[name == post["subreddit"]] for name in SUBREDDIT_INDEXES)


def test_linear_model_uses_all_subreddits_without_broadcast(
    spark, wide_dir, no_broadcast
):
    model = brute_force.Model(TRAIN, TABLES)
    expected = [
        (post["id"], post["score"], model.predict(post))
        for post in brute_force.usable_posts(TEST)
    ]
    assert_same_rows(models.linear_predictions(spark, wide_dir), expected, 1e-7)


@pytest.mark.parametrize("scale", [100.0, 0.01, 0.0])
def test_pca_components_match_dense_eigendecomposition(scale):
    rng = np.random.default_rng(0)
    vocabulary = Vocabulary("subreddit", tuple(map(str, range(500))))
    levels = (500 * rng.random(20_000) ** 3).astype(int)
    values = scale * (
        rng.normal(size=(3, len(levels))) + rng.normal(size=(3, 500))[:, levels]
    )
    moments = Moments(
        ("x", "y", "z", *vocabulary.indicators),
        *kernels.compute_moments(values, levels, 500),
    )
    axes = np.linalg.eigh(
        np.cov(np.vstack([values, np.eye(500)[levels].T]))
    ).eigenvectors.T[:-7:-1]
    expected = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    np.testing.assert_allclose(
        Components.fit(moments, moments.names, vocabulary).loadings, expected, atol=1e-9
    )
