"""Streaming jobs. Each reuses the operator of its batch counterpart, so both produce the same result.

No watermark is set by default, because posts can arrive days late and must still be counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.frames import KEY_COLUMNS
from scorecast.functions.calendar import hour_start
from scorecast.models.score_model import ScoreModel
from scorecast.operators.features import Featurizer
from scorecast.operators.history import TOTALS_SCHEMA, ScoreHistory, score_totals
from scorecast.operators.joins import prefilter_by_keys
from scorecast.operators.translation import find_untranslated_titles
from scorecast.plans.ingest import CleanDumps
from scorecast.schema import LABEL
from scorecast.sources.batched import AppendTable, UpsertTable
from scorecast.streaming.sinks import (
    RunningStream,
    start_batch_sink,
    build_stream_writer,
)


def clean_dumps(
    lines: DataFrame, path: str, interval: str | None = None
) -> RunningStream:
    """Append incoming lines to the clean posts or the quarantine, using the :class:`CleanDumps` partition layout."""
    writer = build_stream_writer(CleanDumps.rows_for(lines), path, interval)
    query = writer.start(
        path, format="parquet", partitionBy=list(CleanDumps.PARTITIONS)
    )
    return RunningStream(query, lambda: CleanDumps(lines.sparkSession, path).posts)


def encode_posts(
    posts: DataFrame, history: ScoreHistory, path: str, interval: str | None = None
) -> RunningStream:
    """Append each incoming post's id with its author and domain score history features."""
    output_schema = (
        "id string, avg_author_score double, domain_avg_score double, commondomain int"
    )
    table = AppendTable(posts.sparkSession, path, output_schema)
    keys_df = posts.select("id", "author", "domain")
    return start_batch_sink(
        keys_df, table, interval, lambda batch_df, _: history.encode(batch_df)
    )


def score_posts(
    posts: DataFrame,
    featurizer: Featurizer,
    model_path: str,
    path: str,
    interval: str | None = None,
) -> RunningStream:
    """Append each incoming post's id with the score predicted by a saved model."""
    model = ScoreModel.load(posts.sparkSession, model_path)
    table = AppendTable(posts.sparkSession, path, "id string, prediction double")
    input_df = posts.drop("author", "domain", LABEL)
    return start_batch_sink(
        input_df,
        table,
        interval,
        lambda batch_df, _: model.predict(featurizer.transform(batch_df)),
    )


def maintain_score_totals(
    posts: DataFrame, path: str, interval: str | None = None
) -> RunningStream:
    """Maintain running score totals per author and per domain. Each micro-batch upserts only the changed keys."""
    return start_batch_sink(
        score_totals(posts),
        UpsertTable(posts.sparkSession, path, TOTALS_SCHEMA, KEY_COLUMNS),
        interval,
    )


def maintain_hourly_scores(
    posts: DataFrame,
    path: str,
    interval: str | None = None,
    close_after: str | None = None,
) -> RunningStream:
    """Maintain the post count and mean score per subreddit and hour. Late posts update their event-time hour.

    This keeps every hour in the state store. ``close_after``, such as "60 days", sets a watermark to bound the
    state: hours that start that long before the latest one seen keep their stored aggregates and drop late posts.
    Set it only if creation times are reliable, since one far-future timestamp would finalize all hours.
    """
    events_df = posts.filter("created_utc IS NOT NULL").withColumn(
        "hour_start", hour_start(F.col("created_utc"))
    )
    if close_after:
        events_df = events_df.withWatermark("hour_start", close_after)
    hourly_df = events_df.groupBy("hour_start", "subreddit").agg(
        F.count("*").alias("post_count"), F.avg(LABEL).alias("mean_score")
    )
    output_schema = (
        "hour_start timestamp, subreddit string, post_count bigint, mean_score double"
    )
    return start_batch_sink(
        hourly_df,
        UpsertTable(
            posts.sparkSession, path, output_schema, ["hour_start", "subreddit"]
        ),
        interval,
    )


def queue_untranslated(
    posts: DataFrame, translations: DataFrame, path: str, interval: str | None = None
) -> RunningStream:
    """Enqueue each untranslated title once, deduplicating against the queue table rather than streaming state."""
    queue = UpsertTable(
        posts.sparkSession, path, "title string, failed_before boolean", ["title"]
    )

    def find_unqueued_titles(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return find_untranslated_titles(batch_df, translations).join(
            prefilter_by_keys(queue.keys(before=batch_id), batch_df),
            "title",
            "left_anti",
        )

    return start_batch_sink(
        posts.select("title"), queue, interval, find_unqueued_titles
    )
