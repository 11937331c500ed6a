"""Queries that fit, tune, evaluate and apply the models."""

from pyspark.sql import DataFrame, SparkSession

from scorecast.frames import repartition_small_input, union_splits
from scorecast.models import validation
from scorecast.models.history_model import HistoryModel
from scorecast.models.inputs import filter_valid_posts
from scorecast.models.training_set import TrainingSet
from scorecast.models.tuning import FOREST, LINEAR, TREE, Family, fit_model
from scorecast.operators.features import Featurizer
from scorecast.operators.history import ScoreHistory
from scorecast.operators.words import StopWords
from scorecast.plans import scoring
from scorecast.plans import training as training_jobs
from scorecast.plans.ingest import store_clean_dumps
from scorecast.plans.promotion import ModelRegistry
from scorecast.queries.encodings import out_of_sample_history_sql
from scorecast.queries.features import store_feature_tables
from scorecast.queries.titles import learn_names
from scorecast.schema import LABEL
from scorecast.sources.scratch import scratch_folder
from scorecast.sources.tables import Tables


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance of the six principal components of the training vectors."""
    return _training_set(spark, data_dir).components.describe(spark)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the valid posts of both months onto the six principal components fitted on the training month."""
    training, test = _prepare_train_test(spark, data_dir, reread=True)
    components = training.components
    return union_splits(
        *(
            components.project(df).select("id", LABEL, *components.names)
            for df in (training.rows, test)
        )
    )


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return elastic net predictions for all valid test posts."""
    training, test = _prepare_train_test(spark, data_dir)
    return fit_model(LINEAR, training).predict(test).select("id", LABEL, "prediction")


def linear_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elastic net's coefficients and intercept, and its RMSE and R2 on both months."""
    return training_jobs.summarise_linear_model(*_prepare_train_test(spark, data_dir))


def linear_input_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the elastic net's coefficients from the principal components back to the original features."""
    return validation.input_weights(_training_set(spark, data_dir))


def linear_errors_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elastic net's test errors per subreddit, including subreddits unseen in training."""
    training, test = _prepare_train_test(spark, data_dir)
    return validation.errors_by_level(
        fit_model(LINEAR, training).predict(test), training.vocabulary
    )


def tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regression tree predictions for all valid posts in both months."""
    return training_jobs.predict_both_months(
        TREE, *_prepare_train_test(spark, data_dir, reread=True)
    )


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest predictions for all valid posts in both months."""
    return training_jobs.predict_both_months(
        FOREST, *_prepare_train_test(spark, data_dir, reread=True)
    )


def tune_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 10-fold R2 for 20 elastic net penalties, and test R2 for the refitted, saved best model."""
    return _tune(LINEAR, spark, data_dir)


def tune_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 10-fold R2 for 16 bin count and depth combinations, and test R2 for the refitted, saved best model."""
    return _tune(TREE, spark, data_dir)


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 10-fold R2 for 16 tree count and depth combinations, and test R2 for the refitted, saved best model."""
    return _tune(FOREST, spark, data_dir)


def train_tune_save_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three regressors from stored feature tables and report results before and after tuning."""
    features = store_feature_tables(
        Tables(spark, data_dir), scratch_folder(spark, "features")
    )
    return training_jobs.train_models(features, scratch_folder(spark, "training"))


def dumps_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model end to end on the earlier raw dumps and return its predictions for the latest dump."""
    tables, featurizer = _load_tables_and_featurizer(spark, data_dir)
    stop_words = StopWords(tables.stop_words)
    return scoring.predict_latest_month(
        tables.dump_lines, featurizer, stop_words, scratch_folder(spark, "latest")
    )


def score_dumps_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the three models, then use them to score the posts in later raw dumps."""
    tables, featurizer = _load_tables_and_featurizer(spark, data_dir)
    models_dir = scratch_folder(spark, "models")
    training_jobs.save_default_models(
        TrainingSet.from_posts(tables.train, featurizer, reread=True), models_dir
    )
    return scoring.score_dumps(
        tables.dump_lines, featurizer, models_dir, scratch_folder(spark, "scores")
    )


def cross_validate_whole_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the linear model on each of ten folds, refitting the whole pipeline on the other nine."""
    return validation.cross_validate_whole_model(_training_set(spark, data_dir))


def rolling_month_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model by training on each month, parsed or raw, and evaluating on the next."""
    tables, featurizer = _load_tables_and_featurizer(spark, data_dir)
    return validation.backtest(*_all_periods(tables), featurizer)


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per month, whether a linear model trained on all earlier posts outperforms the serving model."""
    tables, featurizer = _load_tables_and_featurizer(spark, data_dir)
    registry = ModelRegistry(spark, scratch_folder(spark, "registry"))
    registry.update(*_all_periods(tables), featurizer)
    return registry.decisions().drop("version")


def chained_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual scores in bins of width 25 for each model saved and reloaded as a pipeline stage."""
    return training_jobs.calibrate_chains(
        *_prepare_train_test(spark, data_dir, reread=True),
        scratch_folder(spark, "chains"),
    )


def input_ablation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the linear model's loss in test accuracy when each feature, including the name count, is removed."""
    tables, featurizer = _load_tables_and_featurizer(spark, data_dir)
    return validation.ablate_inputs(
        tables.train, tables.test, featurizer, learn_names(tables)
    )


def text_feature_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether hashed term weights and title embeddings improve the linear model."""
    tables, featurizer = _load_tables_and_featurizer(spark, data_dir)
    return validation.compare_text_features(
        tables.train, tables.test, featurizer, StopWords(tables.stop_words)
    )


def feature_shift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each feature between the training and test months."""
    tables, featurizer = _load_tables_and_featurizer(spark, data_dir)
    return validation.input_shifts(tables.train, tables.test, featurizer)


def source_history_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test scores using only author and domain history."""
    tables = Tables(spark, data_dir)
    return (
        HistoryModel.fit(tables.train)
        .predict(tables.test)
        .select("id", LABEL, "prediction")
    )


def lookup_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for baselines that predict the overall, author or domain mean."""
    tables = Tables(spark, data_dir)
    return validation.baseline_accuracy(ScoreHistory.fit(tables.train), tables.test)


LOOKUP_BASELINE_METRICS_SQL = f"""
    SELECT predictor, count(score) AS scored_rows, sqrt(avg((score - guess) ** 2)) AS rmse,
           1 - rmse ** 2 / nullif(var_pop(score), 0) AS r2
    FROM (SELECT score, unnest(['overall_mean', 'author_mean', 'domain_mean']) AS predictor,
                 unnest([(SELECT avg(score) FROM posts_train), avg_author_score, domain_avg_score]) AS guess
          FROM {out_of_sample_history_sql("posts_test")})
    GROUP BY predictor"""


def _load_tables_and_featurizer(
    spark: SparkSession, data_dir: str
) -> tuple[Tables, Featurizer]:
    tables = Tables(spark, data_dir)
    return tables, Featurizer(tables.translations, tables.lexicon)


def _all_periods(tables: Tables) -> tuple[DataFrame, list[str]]:
    """Return the union of the parsed months and raw dumps with a ``period`` column, and the ordered periods."""
    dumps = store_clean_dumps(tables.dump_lines, scratch_folder(tables.spark, "dumps"))
    dump_posts = dumps.posts.drop("line_id").withColumnRenamed("dump_month", "period")
    posts = (
        repartition_small_input(tables.both_months)
        .withColumnRenamed("split", "period")
        .unionByName(dump_posts)
    )
    return posts, ["train", "test", *dumps.months()]


def _training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    tables, featurizer = _load_tables_and_featurizer(spark, data_dir)
    return TrainingSet.from_posts(tables.train, featurizer)


def _prepare_train_test(
    spark: SparkSession, data_dir: str, reread: bool = False
) -> tuple[TrainingSet, DataFrame]:
    """Return the training set and the features of the valid test posts."""
    tables, featurizer = _load_tables_and_featurizer(spark, data_dir)
    return TrainingSet.from_posts(
        tables.train, featurizer, reread
    ), featurizer.transform(filter_valid_posts(tables.test))


def _tune(family: Family, spark: SparkSession, data_dir: str) -> DataFrame:
    training, test = _prepare_train_test(spark, data_dir, reread=family is not LINEAR)
    return training_jobs.tune_and_save(
        family, training, test, scratch_folder(spark, family.name)
    )
