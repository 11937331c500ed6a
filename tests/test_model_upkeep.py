"""Tests for model pipeline calibration, feature ablation, retraining and promotion."""

from collections import defaultdict

import numpy as np
import pytest

from scorecast.models.inputs import MEASURED_INPUTS
from scorecast.queries import models, translations
from tests import brute_force
from tests.helpers import assert_same_rows, run_sql
from tests.sample_data import odd_tables, write_folder

TABLES = odd_tables()
MONTHS = {"train": TABLES["posts_train"], "test": TABLES["posts_test"]}


@pytest.fixture(scope="module")
def merged_dir(odd_dir, tmp_path_factory) -> str:
    """Return a directory of the edge-case tables with logged replies upserted into the translations table."""
    columns, rows = run_sql(translations.MERGE_TRANSLATION_REPLIES_SQL, odd_dir)
    merged_translations = [dict(zip(columns, row)) for row in rows]
    return write_folder(
        tmp_path_factory.mktemp("merged"),
        {**TABLES, "translations": merged_translations},
    )


def test_calibration_bins_predictions_of_every_reloaded_pipeline(spark, odd_dir):
    actual = models.chained_model_calibration(spark, odd_dir).collect()
    linear_model = brute_force.Model(MONTHS["train"], TABLES)
    bins = defaultdict(list)
    for split, posts in MONTHS.items():
        for post in brute_force.usable_posts(posts):
            prediction = linear_model.predict(post)
            bins[split, min(max(int(prediction // 25), 0), 23) * 25].append(
                (prediction, post["score"])
            )
        for model_name in ("tree", "forest"):
            model_rows = [
                row for row in actual if (row.model, row.split) == (model_name, split)
            ]
            assert sum(row.post_count for row in model_rows) == len(
                brute_force.usable_posts(posts)
            )
            assert all(
                row.band_from == min(max(row.mean_prediction // 25, 0), 23) * 25
                for row in model_rows
            )
    expected = [
        (
            *bin_key,
            len(pairs),
            *np.mean(pairs, axis=0).tolist(),
            brute_force.accuracy(*np.transpose(pairs))[0],
        )
        for bin_key, pairs in bins.items()
    ]
    assert_same_rows(
        [row[1:] for row in actual if row.model == "linear"], expected, 1e-7
    )
    assert all(
        row.mean_prediction == pytest.approx(row.mean_score)
        for row in actual
        if row[:2] == ("tree", "train")
    )


def test_ablation_drops_one_feature_at_a_time(spark, odd_dir):
    def get_entity_features(post: dict) -> list[float]:
        return [brute_force.name_count(post["title"], TABLES)]

    ablated_features = ("none", "subreddit", *MEASURED_INPUTS)
    variants = {
        name: brute_force.Model(MONTHS["train"], TABLES, get_entity_features, name)
        for name in ablated_features
    }
    variants["title_ner_counts"] = brute_force.Model(MONTHS["train"], TABLES)
    split_sizes = [len(brute_force.usable_posts(posts)) for posts in MONTHS.values()]
    metrics = {name: model.accuracy(MONTHS["test"]) for name, model in variants.items()}
    expected = [
        (
            name,
            variants[name].components.shape[1],
            *split_sizes,
            rmse,
            r2,
            rmse - metrics["none"][0],
        )
        for name, (rmse, r2) in metrics.items()
    ]
    assert_same_rows(models.input_ablation_report(spark, odd_dir), expected, 1e-7)


def test_candidate_is_promoted_only_if_it_outperforms_serving_model(spark, odd_dir):
    dump_posts = brute_force.dump_posts(TABLES)
    periods = dict(MONTHS)
    for month in ("2006-05", "2006-06"):
        periods[month] = [post for post in dump_posts if post["dump_month"] == month]
    train_posts = periods.pop("train")
    serving_period = None
    serving_model = None
    expected = []
    for period, posts in periods.items():
        candidate_model = brute_force.Model(train_posts, TABLES)
        candidate_rmse = candidate_model.accuracy(posts)[0]
        serving_rmse = serving_model and serving_model.accuracy(posts)[0]
        split_sizes = len(brute_force.usable_posts(train_posts)), len(
            brute_force.usable_posts(posts)
        )
        expected.append(
            (
                period,
                *split_sizes,
                serving_period,
                candidate_rmse,
                serving_rmse,
                serving_rmse is None or serving_rmse > candidate_rmse,
            )
        )
        serving_period, serving_model = (
            (period, candidate_model)
            if expected[-1][-1]
            else (serving_period, serving_model)
        )
        train_posts = train_posts + posts
    assert_same_rows(models.retrain_and_promote_model(spark, odd_dir), expected, 1e-7)
