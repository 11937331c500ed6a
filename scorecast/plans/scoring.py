"""Batch scoring jobs that write predictions for raw dumps."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.models.metrics import accuracy_columns
from scorecast.models.score_model import ScoreModel, predict_with
from scorecast.models.training_set import TrainingSet
from scorecast.models.tuning import FAMILIES, LINEAR, Family, fit_model
from scorecast.operators.features import Featurizer
from scorecast.operators.words import StopWords
from scorecast.plans.features import build_feature_tables
from scorecast.plans.ingest import store_clean_dumps
from scorecast.schema import LABEL
from scorecast.sources.dumps import POST, parse_posts
from scorecast.sources.files import join_path
from scorecast.sources.scratch import checkpoint
from scorecast.sources.tables import materialize

log = logging.getLogger(__name__)

MODEL_NAMES = tuple(family.name for family in FAMILIES)


def score_dumps(
    lines: DataFrame,
    featurizer: Featurizer,
    models_dir: str,
    output_dir: str,
    names: Sequence[str] = MODEL_NAMES,
) -> DataFrame:
    """Score each parseable line with the models in ``<models_dir>/<name>``; write ``predictions`` partitioned by month.

    Each model adds a ``<name>_prediction`` column. No training data is read.
    """
    models = {
        f"{name}_prediction": ScoreModel.load(
            lines.sparkSession, join_path(models_dir, name)
        )
        for name in names
    }
    # Checkpoint to avoid an expensive second parse when the titles are scanned again for hot keys.
    posts = checkpoint(
        parse_posts(lines)
        .filter(F.col("status") == POST)
        .drop("line", "author", "domain")
    )
    predictions = predict_with(featurizer.transform(posts), models).select(
        "line_id", "dump_month", "id", *models
    )
    return materialize(
        predictions, join_path(output_dir, "predictions"), ["dump_month"]
    )


def predict_latest_month(
    lines: DataFrame,
    featurizer: Featurizer,
    stop_words: StopWords,
    output_dir: str,
    family: Family = LINEAR,
) -> DataFrame:
    """Run the end-to-end pipeline on raw lines: train on all earlier months and score the latest month.

    Each stage is written under ``output_dir``: ``lines``, ``features``, ``model``, ``predictions`` and ``accuracy``.
    """
    dumps = store_clean_dumps(lines, join_path(output_dir, "lines"))
    posts = dumps.posts
    latest_month = max(dumps.months(), default=None)
    train = posts.filter(F.col("dump_month") != latest_month)
    test = posts.filter(F.col("dump_month") == latest_month)
    features_dir = join_path(output_dir, "features")
    tables = build_feature_tables(
        train, test, featurizer, stop_words, features_dir, carried=["line_id"]
    )

    model = fit_model(family, TrainingSet(tables.train, tables.vocabulary))
    model.save(lines.sparkSession, join_path(output_dir, "model"))

    scored_posts = model.predict(tables.test).select(
        "line_id", "id", LABEL, "prediction"
    )
    predictions = materialize(scored_posts, join_path(output_dir, "predictions"))
    metrics = materialize(
        predictions.agg(*accuracy_columns()), join_path(output_dir, "accuracy")
    ).first()
    log.info("On %s: RMSE %s, R2 %s", latest_month, metrics.rmse, metrics.r2)
    return predictions
