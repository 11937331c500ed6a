"""Tests comparing moment-based models and statistics with row-by-row NumPy references and ``pyspark.ml``."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.ml.feature import PCA
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from scorecast.frames import create_local_dataframe
from scorecast.models.inputs import assemble_features, filter_valid_posts
from scorecast.models.linear import LinearModel
from scorecast.models.moments import compute_grouped_moments
from scorecast.operators.categories import Vocabulary
from scorecast.operators.features import Featurizer
from scorecast.queries import encodings, models, streams
from scorecast.sources.tables import Tables
from tests import brute_force
from tests.helpers import assert_same_rows, collect_rows, run_sql
from tests.sample_data import make_posts, odd_tables, write_folder

TABLES = odd_tables()
TRAIN = TABLES["posts_train"]
TEST = TABLES["posts_test"]
USABLE = {
    "train": brute_force.usable_posts(TRAIN),
    "test": brute_force.usable_posts(TEST),
}
TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def model() -> brute_force.Model:
    return brute_force.Model(TRAIN, TABLES)


def split_by_fold(posts: list[dict], fold: int) -> tuple[list[dict], list[dict]]:
    return [p for p in posts if p["created_utc"] % 10 != fold], [
        p for p in posts if p["created_utc"] % 10 == fold
    ]


def fit_small(spark, rows) -> tuple:
    df = create_local_dataframe(spark, rows, "x double, flat double, score double")
    moments = compute_grouped_moments(df, df.columns, F.lit(0)).total()
    fitted_model = LinearModel.fit(moments, ["x", "flat"])
    return (
        *fitted_model.weights.values(),
        fitted_model.intercept,
        *fitted_model.accuracy(moments),
    )


def test_single_feature_matches_closed_form_and_constant_feature_has_zero_weight(spark):
    rows = [(x, 0.1, y) for x, y in enumerate([2, 5, 5, 9, 9, 14], 1)]
    assert fit_small(spark, rows) == pytest.approx(
        (1.999803, 0, 0.334024, 1.105631, 0.917897), abs=1e-6
    )


def test_fit_handles_constant_label_and_empty_input(spark):
    assert fit_small(spark, [(x, 0.1, 0.7) for x in range(7)]) == (0, 0, 0.7, 0, None)
    assert fit_small(spark, []) == (0, 0, None, None, None)


def test_predictions_match_pyspark_ml(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    featurizer = Featurizer(tables.translations, tables.lexicon)
    vocabulary = Vocabulary.fit(tables.train)
    train_df, test_df = (
        assemble_features(featurizer.transform(filter_valid_posts(df)), vocabulary)
        for df in (tables.train, tables.test)
    )
    pca_model = PCA(k=6, inputCol="features", outputCol="reduced").fit(train_df)
    regression = LinearRegression(
        featuresCol="reduced", regParam=0.3, elasticNetParam=0.8, tol=1e-12
    )
    predictions_df = regression.fit(pca_model.transform(train_df)).transform(
        pca_model.transform(test_df)
    )
    assert_same_rows(
        models.linear_predictions(spark, odd_dir),
        collect_rows(predictions_df, "id", "score", "prediction"),
        1e-6,
    )


def test_pca_components(spark, odd_dir, model):
    feature_names = list(
        brute_force.feature_vector(USABLE["train"][0], model.boards, TABLES)
    )
    expected = [
        (
            component + 1,
            feature_index,
            feature_names[feature_index],
            loading,
            model.shares[component],
        )
        for (component, feature_index), loading in np.ndenumerate(model.components)
    ]
    assert_same_rows(models.pca_components(spark, odd_dir), expected)


def test_pca_projection(spark, odd_dir, model):
    expected = [
        (split, post["id"], post["score"], *projection)
        for split, posts in USABLE.items()
        for post, projection in zip(posts, model.project(posts))
    ]
    assert_same_rows(models.pca_projection(spark, odd_dir), expected, TOLERANCE)


def test_linear_summary(spark, odd_dir, model):
    terms = [
        *(f"pc{i}" for i in range(1, 7)),
        "intercept",
        "train_rmse",
        "train_r2",
        "test_rmse",
        "test_r2",
    ]
    values = [
        *model.weights,
        model.intercept,
        *model.accuracy(TRAIN),
        *model.accuracy(TEST),
    ]
    assert_same_rows(
        models.linear_summary(spark, odd_dir), zip(terms, values), TOLERANCE
    )


def test_feature_weights(spark, odd_dir, model):
    feature_names = brute_force.feature_vector(USABLE["train"][0], model.boards, TABLES)
    weights = model.weights @ model.components
    expected = zip(
        feature_names, weights, weights * model.vectors(USABLE["train"]).std(axis=0)
    )
    assert_same_rows(models.linear_input_weights(spark, odd_dir), expected, TOLERANCE)


def test_errors_by_subreddit(spark, odd_dir, model):
    expected = []
    for subreddit in {post["subreddit"] for post in USABLE["test"]}:
        posts = [post for post in USABLE["test"] if post["subreddit"] == subreddit]
        means = brute_force.scores(posts).mean(), np.mean(
            [model.predict(post) for post in posts]
        )
        expected.append(
            (
                subreddit,
                subreddit in model.boards,
                len(posts),
                *means,
                *model.accuracy(posts),
            )
        )
    assert_same_rows(
        models.linear_errors_by_subreddit(spark, odd_dir), expected, TOLERANCE
    )


def test_hyperparameter_tuning(spark, odd_dir, model):
    def compute_r2_scores(
        train_posts: list[dict], eval_posts: list[dict], param_sets
    ) -> list[float]:
        x_train = model.project(train_posts)
        x_eval = model.project(eval_posts)
        fits = (
            brute_force.elastic_net(x_train, brute_force.scores(train_posts), *params)
            for params in param_sets
        )
        return [
            brute_force.accuracy(
                brute_force.scores(eval_posts), x_eval @ weights + intercept
            )[1]
            for weights, intercept in fits
        ]

    param_grid = list(product((0.3, 0.5, 1.0, 2.0, 4.0), (0.1, 0.2, 0.4, 0.8)))
    mean_r2_scores = np.mean(
        [
            compute_r2_scores(*split_by_fold(USABLE["train"], fold), param_grid)
            for fold in range(10)
        ],
        axis=0,
    )
    best_params = param_grid[mean_r2_scores.argmax()]
    (test_r2,) = compute_r2_scores(USABLE["train"], USABLE["test"], [best_params])
    expected = [
        (
            *params,
            len(USABLE["train"]),
            mean_r2,
            params == best_params,
            test_r2 if params == best_params else None,
        )
        for params, mean_r2 in zip(param_grid, mean_r2_scores)
    ]
    assert_same_rows(models.tune_linear_model(spark, odd_dir), expected, TOLERANCE)


def test_cross_validation_refits_full_pipeline_per_fold(spark, odd_dir):
    splits = [split_by_fold(USABLE["train"], fold) for fold in range(10)]
    expected = [
        (
            fold,
            len(train_posts),
            len(eval_posts),
            *brute_force.Model(train_posts, TABLES).accuracy(eval_posts),
        )
        for fold, (train_posts, eval_posts) in enumerate(splits)
    ]
    assert_same_rows(
        models.cross_validate_whole_model(spark, odd_dir), expected, TOLERANCE
    )


def test_backtest_covers_parsed_and_raw_months(spark, odd_dir):
    periods = {"train": TRAIN, "test": TEST}
    for post in brute_force.dump_posts(TABLES):
        periods.setdefault(post["dump_month"], []).append(post)
    expected = []
    for train_period, test_period in pairwise(periods):
        y_train, y_test = (
            brute_force.scores(brute_force.usable_posts(periods[name]))
            for name in (train_period, test_period)
        )
        metrics = brute_force.Model(periods[train_period], TABLES).accuracy(
            periods[test_period]
        )
        baseline_rmse, _ = brute_force.accuracy(y_test, y_train.mean())
        expected.append(
            (
                train_period,
                test_period,
                len(y_train),
                len(y_test),
                *metrics,
                baseline_rmse,
            )
        )
    assert_same_rows(models.rolling_month_backtest(spark, odd_dir), expected, TOLERANCE)


def test_text_features(spark, odd_dir, model):
    actual = {
        name: metrics
        for name, *metrics in collect_rows(
            models.text_feature_regression(spark, odd_dir)
        )
    }
    num_features = len(model.boards) + 19
    split_sizes = [len(posts) for posts in USABLE.values()]
    tf_idf_model = brute_force.Model(TRAIN, TABLES, brute_force.fit_tf_idf(TABLES))
    assert actual["base"] == pytest.approx(
        [num_features, *split_sizes, *model.accuracy(TEST)]
    )
    assert actual["tf_idf"] == pytest.approx(
        [num_features + 15, *split_sizes, *tf_idf_model.accuracy(TEST)]
    )
    assert (
        actual["tf_idf_vectors"][:3] == [num_features + 20, *split_sizes]
        and np.isfinite(actual["tf_idf_vectors"]).all()
    )


def test_unscored_test_posts_do_not_affect_text_models(
    spark, odd_dir, tmp_path, spread_small_inputs
):
    unscored_posts = [{**post, "score": None} for post in make_posts(1000, month=5)]
    extended_dir = write_folder(
        tmp_path, {**TABLES, "posts_test": TEST + unscored_posts}
    )
    before_df, after_df = (
        models.text_feature_regression(spark, data_dir)
        for data_dir in (odd_dir, extended_dir)
    )
    assert_same_rows(after_df, collect_rows(before_df), 1e-11)


def test_feature_shifts(spark, odd_dir, model):
    feature_names = brute_force.feature_vector(USABLE["train"][0], model.boards, TABLES)
    expected = []
    for name, *samples in zip(
        feature_names, *(model.vectors(posts).T for posts in USABLE.values())
    ):
        *stats, abs_t, _ = brute_force.t_test(*(sample.tolist() for sample in samples))
        expected.append(
            (name, *stats, *(sample.std(ddof=1) for sample in samples), abs_t)
        )
    assert_same_rows(models.feature_shift_tests(spark, odd_dir), expected)


def test_history_regression(spark, odd_dir):
    def get_features_by_id(sql: str) -> dict[str, dict]:
        columns, rows = run_sql(sql, odd_dir)
        return {row[0]: dict(zip(columns, row)) for row in rows}

    def build_feature_matrix(posts: list[dict], means: dict, flags: dict) -> np.ndarray:
        return np.array(
            [
                [
                    *map(means[p["id"]].get, encodings.MEANS),
                    flags[p["id"]]["commondomain"],
                ]
                for p in posts
            ]
        )

    out_of_fold_means = get_features_by_id(encodings.OUT_OF_FOLD_SCORE_MEANS_SQL)
    train_features = get_features_by_id(encodings.ENCODE_TRAIN_POSTS_SQL)
    test_features = get_features_by_id(encodings.ENCODE_TEST_POSTS_SQL)
    scored_posts = [post for post in TRAIN if post["score"] is not None]
    weights, intercept = brute_force.elastic_net(
        build_feature_matrix(scored_posts, out_of_fold_means, train_features),
        brute_force.scores(scored_posts),
    )
    predictions = (
        build_feature_matrix(TEST, test_features, test_features) @ weights + intercept
    )
    expected = [
        (post["id"], post["score"], prediction)
        for post, prediction in zip(TEST, predictions)
    ]
    assert_same_rows(
        models.source_history_regression(spark, odd_dir), expected, TOLERANCE
    )


def test_latest_dump_is_scored_by_model_trained_on_earlier_dumps(spark, odd_dir):
    posts = brute_force.dump_posts(TABLES)
    may_posts, june_posts = (
        [post for post in posts if post["dump_month"] == month]
        for month in ("2006-05", "2006-06")
    )
    may_model = brute_force.Model(may_posts, TABLES)
    expected = [
        (post["line_id"], post["id"], post["score"], may_model.predict(post))
        for post in june_posts
    ]
    assert_same_rows(models.dumps_to_predictions(spark, odd_dir), expected, TOLERANCE)


def test_streaming_predictions_match_batch(spark, odd_dir, model):
    expected = [(post["id"], model.predict(post)) for post in TEST]
    assert_same_rows(streams.stream_score_posts(spark, odd_dir), expected, TOLERANCE)


def test_saved_models_score_exactly_the_complete_posts_of_later_dumps(
    spark, odd_dir, model
):
    actual = collect_rows(models.score_dumps_with_saved_model(spark, odd_dir))
    expected = [
        (p["line_id"], p["dump_month"], p["id"], model.predict(p))
        for p in brute_force.dump_posts(TABLES)
    ]
    assert_same_rows([row[:4] for row in actual], expected, TOLERANCE)
    assert all(
        (linear is None) == (tree is None) == (forest is None)
        for *_, linear, tree, forest in actual
    )
