"""Command-line interface with one subcommand per job, each taking its input and output paths."""

import argparse
import inspect
import logging
import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorecast import schema
from scorecast.operators.features import Featurizer
from scorecast.operators.words import StopWords
from scorecast.plans import exploration, features, ingest, lookups, scoring, training
from scorecast.plans.promotion import ModelRegistry
from scorecast.plans.translations import TranslationStore, read_translations
from scorecast.queries.catalog import all_queries
from scorecast.session import build_session
from scorecast.sources.dumps import read_dump_files
from scorecast.sources.files import join_path
from scorecast.sources.tables import read_table, materialize, stream_table
from scorecast.sources.translation_service import HttpTranslator, TranslationService
from scorecast.streaming import jobs

API_KEY_VARIABLE = "SCORECAST_TRANSLATION_KEY"
# Prevents a stream that starts with a large backlog from processing all of it in one micro-batch.
FILES_PER_BATCH = 1000

# CLI options are derived from each command's function signature. Parameters without a default are required.
OPTIONS = {
    "posts": {"help": "location of the posts"},
    "train": {"help": "location of the training month's posts"},
    "test": {"help": "location of the test month's posts"},
    "post_format": {
        "choices": ("parquet", "json"),
        "help": "file format of the posts (default: parquet)",
    },
    "dumps": {
        "nargs": "+",
        "help": "MONTH=PATH for each text dump, or the location of one table of dump lines",
    },
    "lines": {"help": "folder in which Parquet files of dump lines arrive"},
    "translations": {
        "help": "location of the translations: a Parquet table or a translation store"
    },
    "translation_store": {"help": "folder of the translation store"},
    "start_from": {
        "help": "Parquet table of translations that fills the store if it is new"
    },
    "replies": {"help": "Parquet table of the translation service's replies"},
    "service_url": {
        "help": f"the service's /translate address; its key is read from ${API_KEY_VARIABLE}"
    },
    "lexicon": {"help": "Parquet table of word polarities"},
    "stop_words": {
        "help": "Parquet table of stop words (default: Spark's English list)"
    },
    "history": {
        "help": "folder written by store-lookups, merge-month or stream-totals"
    },
    "feature_tables": {"help": "folder written by build-features"},
    "models": {"help": "folder that holds the saved models linear, tree and forest"},
    "model": {"help": "folder of one saved model"},
    "month": {"type": int, "help": "the month as a number, such as 200604"},
    "single_file": {
        "action": "store_true",
        "help": "write each feature table as one file; for small exports",
    },
    "rebuild": {
        "action": "store_true",
        "help": "build the feature tables even if complete ones exist",
    },
    "interval": {
        "help": 'keep running with this trigger, such as "1 minute" (default: stop when caught up)'
    },
    "files_per_batch": {
        "type": int,
        "help": "the most files that one micro-batch takes (default: %(default)s)",
    },
    "close_after": {
        "help": 'stop correcting hours of this age, such as "60 days", to bound state (default: never)'
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "folder that holds the tables as <table>.parquet"},
    "output": {"help": "folder for the job's results"},
}


def clean_dumps(spark, dumps, output):
    """Parse raw dumps into clean posts by month, and quarantine malformed lines."""
    ingest.clean_dumps(_read_dump_lines(spark, dumps), output)


def prune(spark, train, test, output, post_format="parquet"):
    """Find uninformative columns in the training month and drop them from both months."""
    _show_report(
        ingest.prune_months(
            read_table(spark, train, post_format),
            read_table(spark, test, post_format),
            output,
        )
    )


def explore(spark, posts, output, post_format="parquet"):
    """Write the data for a month's correlation, box, histogram and scatter plots."""
    exploration.explore(
        read_table(spark, posts, post_format, schema.POST_SCHEMA), output
    )


def build_features(
    spark,
    train,
    test,
    translations,
    lexicon,
    output,
    stop_words=None,
    post_format="parquet",
    single_file=False,
):
    """Build and write the feature tables for a training month and a test month."""
    split_dfs = [
        read_table(spark, path, post_format, schema.POST_SCHEMA)
        for path in (train, test)
    ]
    featurizer = _load_featurizer(spark, translations, lexicon)
    return features.build_feature_tables(
        *split_dfs, featurizer, _load_stop_words(spark, stop_words), output, single_file
    )


def correlate_features(
    spark,
    train,
    test,
    translations,
    lexicon,
    output,
    stop_words=None,
    post_format="parquet",
    rebuild=False,
):
    """Correlate all numeric features, building the feature tables only if they are missing or --rebuild is set."""

    def build_tables(output_dir: str) -> features.FeatureTables:
        return build_features(
            spark,
            train,
            test,
            translations,
            lexicon,
            output_dir,
            stop_words,
            post_format,
        )

    features.correlate_features(spark, output, build_tables, rebuild)


def refresh_features(spark, feature_tables, translations, lexicon, stop_words=None):
    """Apply new translations to stored feature tables. Pass the same lexicon and stop words used to build them."""
    featurizer = _load_featurizer(spark, translations, lexicon)
    features.refresh_titles(
        spark, feature_tables, featurizer, _load_stop_words(spark, stop_words)
    )


def train_models(spark, feature_tables, output):
    """Fit, tune, evaluate and save a linear model, a decision tree and a random forest."""
    _show_report(
        training.train_models(
            features.FeatureTables.load(spark, feature_tables), output
        )
    )


def score_dumps(spark, dumps, translations, lexicon, models, output):
    """Score raw dumps with saved models."""
    scoring.score_dumps(
        _read_dump_lines(spark, dumps),
        _load_featurizer(spark, translations, lexicon),
        models,
        output,
    )


def predict_latest(spark, dumps, translations, lexicon, output, stop_words=None):
    """Run the end-to-end pipeline: train on the earlier raw dumps and score the latest."""
    featurizer = _load_featurizer(spark, translations, lexicon)
    scoring.predict_latest_month(
        _read_dump_lines(spark, dumps),
        featurizer,
        _load_stop_words(spark, stop_words),
        output,
    )


def promote_model(spark, dumps, translations, lexicon, output):
    """For each pending month, train a candidate model on the earlier dumps and promote it if it performs better."""
    cleaned = ingest.store_clean_dumps(
        _read_dump_lines(spark, dumps), join_path(output, "lines")
    )
    posts = cleaned.posts.withColumnRenamed("dump_month", "period")
    registry = ModelRegistry(spark, output)
    registry.update(
        posts, cleaned.months(), _load_featurizer(spark, translations, lexicon)
    )
    _show_report(registry.decisions().orderBy("version"))


def store_lookups(spark, posts, output, post_format="parquet"):
    """Write a month's author and domain lookup tables."""
    lookups.store_lookups(
        read_table(spark, posts, post_format, schema.POST_SCHEMA), output
    )


def merge_month(spark, posts, month, output, post_format="parquet"):
    """Merge a completed month into the running author and domain totals."""
    lookups.merge_month(
        read_table(spark, posts, post_format, schema.POST_SCHEMA), output, month
    )


def merge_replies(spark, translation_store, replies, start_from=None):
    """Upsert logged translation service responses into the translation store."""
    store = _open_translation_store(spark, translation_store, start_from)
    store.merge_replies(read_table(spark, replies, columns=schema.REPLY_SCHEMA))


def translate_backlog(
    spark, translation_store, posts, service_url, start_from=None, post_format="parquet"
):
    """Send untranslated post titles to a translation service and store the responses."""
    service = TranslationService(
        HttpTranslator(service_url, os.environ.get(API_KEY_VARIABLE))
    )
    store = _open_translation_store(spark, translation_store, start_from)
    store.translate_backlog(
        read_table(spark, posts, post_format, schema.POST_SCHEMA), service
    )


def stream_clean(spark, lines, output, interval=None, files_per_batch=FILES_PER_BATCH):
    """Clean dump lines as they arrive."""
    stream_df = stream_table(
        spark, lines, schema.DUMP_LINE_SCHEMA, files_per_batch=files_per_batch
    )
    jobs.clean_dumps(stream_df, output, interval).finish()


def stream_encode(
    spark,
    posts,
    history,
    output,
    interval=None,
    post_format="parquet",
    files_per_batch=FILES_PER_BATCH,
):
    """Enrich a stream of posts with stored author and domain history."""
    stream_df = stream_table(
        spark, posts, schema.POST_SCHEMA, post_format, files_per_batch
    )
    jobs.encode_posts(
        stream_df, lookups.read_history(spark, history), output, interval
    ).finish()


def stream_score(
    spark,
    posts,
    translations,
    lexicon,
    model,
    output,
    interval=None,
    post_format="parquet",
    files_per_batch=FILES_PER_BATCH,
):
    """Score a stream of posts with a saved model."""
    stream_df = stream_table(
        spark, posts, schema.POST_SCHEMA, post_format, files_per_batch
    )
    jobs.score_posts(
        stream_df,
        _load_featurizer(spark, translations, lexicon),
        model,
        output,
        interval,
    ).finish()


def stream_totals(
    spark,
    posts,
    output,
    interval=None,
    post_format="parquet",
    files_per_batch=FILES_PER_BATCH,
):
    """Incrementally update the author and domain totals from a stream of posts."""
    stream_df = stream_table(
        spark, posts, schema.POST_SCHEMA, post_format, files_per_batch
    )
    jobs.maintain_score_totals(stream_df, output, interval).finish()


def stream_hourly(
    spark,
    posts,
    output,
    interval=None,
    post_format="parquet",
    files_per_batch=FILES_PER_BATCH,
    close_after=None,
):
    """Incrementally update the post count and mean score per subreddit and hour from a stream of posts."""
    stream_df = stream_table(
        spark, posts, schema.POST_SCHEMA, post_format, files_per_batch
    )
    jobs.maintain_hourly_scores(stream_df, output, interval, close_after).finish()


def stream_backlog(
    spark,
    posts,
    translations,
    output,
    interval=None,
    post_format="parquet",
    files_per_batch=FILES_PER_BATCH,
):
    """Queue each untranslated title once as posts arrive."""
    stream_df = stream_table(
        spark, posts, schema.POST_SCHEMA, post_format, files_per_batch
    )
    jobs.queue_untranslated(
        stream_df, read_translations(spark, translations), output, interval
    ).finish()


def query(spark, name, data, output=None):
    """Run a named query over a data folder, and write or preview its result."""
    result = all_queries()[name](spark, data)
    if output:
        materialize(result, join_path(output, name))
    else:
        _show_report(result)


COMMANDS = (
    *(
        clean_dumps,
        prune,
        explore,
        build_features,
        correlate_features,
        refresh_features,
    ),
    *(train_models, score_dumps, predict_latest, promote_model),
    *(store_lookups, merge_month, merge_replies, translate_backlog),
    *(
        stream_clean,
        stream_encode,
        stream_score,
        stream_totals,
        stream_hourly,
        stream_backlog,
    ),
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="scorecast", description="Predict the score of forum posts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler in COMMANDS:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        for parameter in list(inspect.signature(handler).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **kwargs,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scorecast").setLevel(logging.INFO)
    options.pop("run")(build_session(), **options)


def _read_dump_lines(spark: SparkSession, dumps: Sequence[str]) -> DataFrame:
    matches = [re.fullmatch(r"(\d{4}-\d{2})=(.+)", dump) for dump in dumps]
    if all(matches):
        return read_dump_files(spark, dict(match.groups() for match in matches))
    if len(dumps) > 1:
        raise ValueError(
            "Give several dumps as MONTH=PATH each, such as 2006-05=dumps/may.json."
        )
    return read_table(spark, dumps[0], columns=schema.DUMP_LINE_SCHEMA)


def _load_featurizer(
    spark: SparkSession, translations: str, lexicon: str
) -> Featurizer:
    return Featurizer(
        read_translations(spark, translations),
        read_table(spark, lexicon, columns=schema.LEXICON_SCHEMA),
    )


def _load_stop_words(spark: SparkSession, path: str | None) -> StopWords:
    if path is None:
        return StopWords.english(spark)
    return StopWords(read_table(spark, path, columns=schema.STOP_WORD_SCHEMA))


def _open_translation_store(
    spark: SparkSession, path: str, start_from: str | None
) -> TranslationStore:
    store = TranslationStore(spark, path)
    if start_from:
        store.start_from(read_translations(spark, start_from))
    return store


def _show_report(report: DataFrame) -> None:
    report.show(100, truncate=40)
