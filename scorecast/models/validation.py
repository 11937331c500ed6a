"""Linear model validation: cross-validation, monthly backtests and baseline comparisons."""

import math
from collections.abc import Container, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.frames import create_local_dataframe, union_splits
from scorecast.models.components import Components
from scorecast.models.inputs import (
    MEASURED_INPUTS,
    input_names,
    is_valid_post,
    filter_valid_posts,
)
from scorecast.models.linear import LinearFamily, LinearModel
from scorecast.models.metrics import Accuracy, accuracy_columns
from scorecast.models.moments import Moments, compute_grouped_moments
from scorecast.models.training_set import TrainingSet
from scorecast.operators.categories import Vocabulary
from scorecast.operators.embeddings import Embeddings
from scorecast.operators.entities import NAME_COUNT, NameFinder
from scorecast.operators.features import CONTENT_WORDS, Featurizer, with_content_words
from scorecast.operators.history import ScoreHistory
from scorecast.operators.term_weights import InverseFrequencies, with_hashed_counts
from scorecast.operators.words import StopWords
from scorecast.schema import LABEL
from scorecast.sources.scratch import materialize


def cross_validate_whole_model(training: TrainingSet) -> DataFrame:
    """Evaluate the linear model on each fold, fitting the vocabulary, components and weights on the other folds."""
    rows = []
    for fold, holdout_moments in training.folds.groups.items():
        train_moments = training.folds.without(fold)
        rows.append(
            (
                fold,
                train_moments.count,
                holdout_moments.count,
                *_refit_and_evaluate(
                    train_moments, holdout_moments, training.vocabulary
                ),
            )
        )
    schema = "fold int, fit_rows bigint, held_rows bigint, rmse double, r2 double"
    return create_local_dataframe(training.rows.sparkSession, rows, schema)


def backtest(
    posts: DataFrame, periods: Sequence[str], featurizer: Featurizer
) -> DataFrame:
    """Train on each period and test on the next, computing the moments of all periods in one scan.

    ``posts`` must have a ``period`` column. ``baseline_rmse`` is the error of always predicting the training mean.
    """
    vocabulary = Vocabulary.fit(posts)
    moments = compute_grouped_moments(
        featurizer.transform(filter_valid_posts(posts)),
        (*MEASURED_INPUTS, LABEL),
        F.col("period"),
        vocabulary,
    )
    rows = []
    for train_period, test_period in pairwise(periods):
        train_moments = moments[train_period]
        test_moments = moments[test_period]
        baseline = LinearModel(
            {}, float(train_moments.mean([LABEL])[0]) if train_moments.count else None
        )
        accuracy = _refit_and_evaluate(train_moments, test_moments, vocabulary)
        rows.append(
            (
                train_period,
                test_period,
                train_moments.count,
                test_moments.count,
                *accuracy,
                baseline.accuracy(test_moments).rmse,
            )
        )
    schema = """fit_period string, score_period string, fit_rows bigint, scored_rows bigint,
                 rmse double, r2 double, baseline_rmse double"""
    return create_local_dataframe(posts.sparkSession, rows, schema)


def compare_text_features(
    train: DataFrame, test: DataFrame, featurizer: Featurizer, stop_words: StopWords
) -> DataFrame:
    """Compare the linear model's test metrics on base features, with TF-IDF, and with TF-IDF plus title embeddings."""
    vocabulary = Vocabulary.fit(train)

    def prepare_features(posts: DataFrame) -> DataFrame:
        features = with_content_words(featurizer.transform(posts), stop_words)
        return features.select(
            is_valid_post().alias("usable"),
            "subreddit",
            CONTENT_WORDS,
            LABEL,
            *MEASURED_INPUTS,
        )

    train_features = materialize(prepare_features(train), "titles")
    idf = InverseFrequencies.fit(with_hashed_counts(train_features, CONTENT_WORDS))
    embeddings = Embeddings.fit(train_features, CONTENT_WORDS)

    # Compute term frequencies first to keep the token arrays out of the shuffle.
    tf_df = with_hashed_counts(
        union_splits(
            train_features.filter("usable"), prepare_features(filter_valid_posts(test))
        ),
        CONTENT_WORDS,
    )
    all_features = idf.transform(embeddings.transform(tf_df, CONTENT_WORDS))
    variants = {
        "base": [],
        "tf_idf": idf.columns,
        "tf_idf_vectors": idf.columns + embeddings.columns,
    }
    moments = compute_grouped_moments(
        all_features,
        (*MEASURED_INPUTS, *variants["tf_idf_vectors"], LABEL),
        F.col("split"),
        vocabulary,
    )
    train_moments = moments["train"]
    test_moments = moments["test"]
    base_input_count = len(input_names(vocabulary.indicators))
    results = [
        (
            name,
            base_input_count + len(extra_inputs),
            train_moments.count,
            test_moments.count,
            *_refit_and_evaluate(train_moments, test_moments, vocabulary, extra_inputs),
        )
        for name, extra_inputs in variants.items()
    ]
    schema = "variant string, input_count int, train_rows bigint, test_rows bigint, rmse double, r2 double"
    return create_local_dataframe(train.sparkSession, results, schema)


def ablate_inputs(
    train: DataFrame, test: DataFrame, featurizer: Featurizer, name_finder: NameFinder
) -> DataFrame:
    """Run a leave-one-out feature ablation over the linear model's inputs and the named entity count.

    Components and weights are refitted per variant from one scan. The indicators are ablated together as ``subreddit``.
    """
    vocabulary = Vocabulary.fit(train)
    measured_inputs = (*MEASURED_INPUTS, NAME_COUNT)
    features = featurizer.transform(filter_valid_posts(union_splits(train, test)))
    projected_df = features.select(
        "split", "subreddit", "title_translated", LABEL, *MEASURED_INPUTS
    )
    enriched_df = name_finder.with_entity_count(projected_df, "title_translated")
    moments = compute_grouped_moments(
        enriched_df, (*measured_inputs, LABEL), F.col("split"), vocabulary
    )
    train_moments = moments["train"]
    test_moments = moments["test"]
    variants = {
        "none": set(),
        "subreddit": set(vocabulary.indicators),
        **{name: {name} for name in measured_inputs},
    }
    metrics = {
        name: _refit_and_evaluate(
            train_moments, test_moments, vocabulary, [NAME_COUNT], excluded
        )
        for name, excluded in variants.items()
    }
    rows = []
    for name, (rmse, r2) in metrics.items():
        input_count = (
            len(measured_inputs) + len(vocabulary.levels) - len(variants[name])
        )
        rmse_increase = None if rmse is None else rmse - metrics["none"].rmse
        rows.append(
            (
                name,
                input_count,
                train_moments.count,
                test_moments.count,
                rmse,
                r2,
                rmse_increase,
            )
        )
    schema = """left_out string, input_count int, train_rows bigint, test_rows bigint,
                 rmse double, r2 double, rmse_increase double"""
    return create_local_dataframe(train.sparkSession, rows, schema)


def input_shifts(
    train: DataFrame, test: DataFrame, featurizer: Featurizer
) -> DataFrame:
    """Measure feature drift: each input's mean and sample standard deviation per split, and the absolute t statistic."""
    vocabulary = Vocabulary.fit(train)
    features = featurizer.transform(filter_valid_posts(union_splits(train, test)))
    moments = compute_grouped_moments(
        features, MEASURED_INPUTS, F.col("split"), vocabulary
    )
    splits = (moments["train"], moments["test"])
    rows = []
    names = input_names(vocabulary.indicators)
    counts = [split.count for split in splits]
    for name, *variances in zip(
        names, *[split.variances(names) for split in splits], strict=True
    ):
        means = [split.mean([name])[0] if split.count else None for split in splits]
        stddevs = [
            math.sqrt(variance * n / (n - 1)) if n > 1 else None
            for variance, n in zip(variances, counts)
        ]
        std_error = (
            0.0
            if None in stddevs
            else math.hypot(*(s / math.sqrt(n) for s, n in zip(stddevs, counts)))
        )
        rows.append(
            (
                name,
                *counts,
                *means,
                *stddevs,
                abs(means[0] - means[1]) / std_error if std_error else None,
            )
        )
    schema = """feature string, train_rows bigint, test_rows bigint, train_mean double, test_mean double,
                 train_stddev double, test_stddev double, abs_t double"""
    return create_local_dataframe(train.sparkSession, rows, schema)


def input_weights(training: TrainingSet) -> DataFrame:
    """Map the default linear model's component weights back to the original inputs.

    ``weight`` is the change in predicted score per unit of the input, and ``effect`` per standard deviation.
    """
    components = training.components
    moments = training.folds.total()
    model = LinearFamily().fit(training)
    weights = (
        np.array([model.weights[name] for name in components.names])
        @ components.loadings
    )
    rows = zip(
        components.inputs,
        weights,
        weights * np.sqrt(moments.variances(components.inputs)),
        strict=True,
    )
    return create_local_dataframe(
        training.rows.sparkSession, rows, "feature string, weight double, effect double"
    )


def baseline_accuracy(history: ScoreHistory, test: DataFrame) -> DataFrame:
    """Evaluate baselines that predict the historical mean score overall, per author and per domain."""
    global_mean = history.totals.filter("key_kind = 'author'").selectExpr(
        "try_divide(sum(score_sum), sum(scored_count))"
    )
    predictions = history.encode(test.filter(F.col(LABEL).isNotNull())).withColumn(
        "overall", global_mean.scalar()
    )
    predictors = {
        "overall_mean": "overall",
        "author_mean": "avg_author_score",
        "domain_mean": "domain_avg_score",
    }
    metric_cols = [
        F.struct(*accuracy_columns(column)).alias(name)
        for name, column in predictors.items()
    ]
    wide_df = predictions.agg(F.count("*").alias("scored_rows"), *metric_cols)
    long_df = wide_df.unpivot("scored_rows", list(predictors), "predictor", "accuracy")
    return long_df.select("predictor", "scored_rows", "accuracy.*")


def errors_by_level(predictions: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the mean score, mean prediction and metrics per category level, flagging levels seen in training."""
    level_metrics = predictions.groupBy(vocabulary.column).agg(
        F.count("*").alias("post_count"),
        F.avg(LABEL).alias("mean_score"),
        F.avg("prediction").alias("mean_prediction"),
        *accuracy_columns(),
    )
    seen_in_train = (F.col(vocabulary.index_column) < len(vocabulary.levels)).alias(
        "seen_in_train"
    )
    return vocabulary.with_index(level_metrics).select(
        vocabulary.column, seen_in_train, *level_metrics.columns[1:]
    )


def _refit_and_evaluate(
    train_moments: Moments,
    test_moments: Moments,
    vocabulary: Vocabulary,
    extra_inputs: Sequence[str] = (),
    excluded_inputs: Container[str] = (),
) -> Accuracy:
    """Fit indicators, components and weights on the training moments only, and evaluate on the test moments.

    ``vocabulary`` only names the levels in the moments. Levels absent from the training rows get no indicator.
    """
    frequencies = train_moments.mean(vocabulary.indicators)
    seen_indicators = [
        name
        for name, freq in zip(vocabulary.indicators, frequencies, strict=True)
        if freq > 0
    ]
    inputs = [
        name
        for name in (*input_names(seen_indicators), *extra_inputs)
        if name not in excluded_inputs
    ]
    components = Components.fit(train_moments, inputs, vocabulary)
    model = LinearModel.fit(components.project_moments(train_moments), components.names)
    return model.accuracy(components.project_moments(test_moments))
