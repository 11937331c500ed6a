"""Ingest raw monthly dumps and write them as cleaned posts."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.frames import create_local_dataframe
from scorecast.operators.cleaning import clean_posts, fill_missing
from scorecast.operators.profiling import PruneRules, count_nulls, column_verdicts
from scorecast.schema import DUMP_LINE_SCHEMA, POST_FIELDS, POST_SCHEMA
from scorecast.session import run_concurrently
from scorecast.sources.dumps import BAD, BLANK, POST, parse_posts
from scorecast.sources.files import join_path
from scorecast.sources.tables import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanDumps:
    """Cleaned posts (``status=post``) and quarantined lines (``status=bad``), partitioned by status and month.

    Keeping both under one root lets a single write produce them, so every line is parsed only once.
    """

    spark: SparkSession
    path: str

    PARTITIONS = ("status", "dump_month")

    @staticmethod
    def rows_for(lines: DataFrame) -> DataFrame:
        """Parse a batch or stream of lines into output rows. Only malformed lines keep their raw text."""
        parsed = fill_missing(parse_posts(lines).filter(F.col("status") != BLANK))
        return parsed.withColumn("line", F.when(F.col("status") == BAD, F.col("line")))

    @property
    def posts(self) -> DataFrame:
        """The successfully parsed posts, with their ``line_id`` and ``dump_month``."""
        return self._read(POST).select("line_id", "dump_month", *POST_FIELDS)

    @property
    def quarantine(self) -> DataFrame:
        """The malformed lines: those that are neither blank nor exactly one JSON object."""
        return self._read(BAD).select("line_id", "dump_month", "line")

    def months(self) -> list[str]:
        """Return the months that have posts, in ascending order."""
        return sorted(
            row.dump_month
            for row in self.posts.select("dump_month").distinct().collect()
        )

    def _read(self, status: str) -> DataFrame:
        df = self.spark.read.schema(
            f"{DUMP_LINE_SCHEMA}, status string, {POST_SCHEMA}"
        ).parquet(self.path)
        return df.filter(F.col("status") == status)


def store_clean_dumps(lines: DataFrame, path: str) -> CleanDumps:
    """Parse the lines and overwrite the posts and quarantined lines at ``path``."""
    CleanDumps.rows_for(lines).write.parquet(
        path, mode="overwrite", partitionBy=CleanDumps.PARTITIONS
    )
    return CleanDumps(lines.sparkSession, path)


def clean_dumps(lines: DataFrame, output: str) -> CleanDumps:
    """Write the cleaned dumps to ``<output>/lines``, and monthly column and null counts to ``<output>/report``."""
    cleaned = store_clean_dumps(lines, join_path(output, "lines"))
    null_counts = count_nulls(cleaned.posts.drop("line_id"), by=["dump_month"])
    materialize(
        null_counts.withColumn("column_count", F.lit(len(POST_FIELDS))),
        join_path(output, "report"),
    )
    return cleaned


def prune_months(
    train: DataFrame, test: DataFrame, output: str, rules: PruneRules = PruneRules()
) -> DataFrame:
    """Profile the training month to choose which columns to drop, and write both months without them.

    The months are written to ``train`` and ``test`` under ``output``. The returned report, also written to
    ``report``, has every raw column's profile and verdict and, for retained columns, each month's remaining nulls.
    """
    spark = train.sparkSession
    verdicts_df = column_verdicts(train, rules)
    verdicts = verdicts_df.collect()
    dropped_columns = [row.column_name for row in verdicts if row.dropped]

    def prune_split(split: str, posts: DataFrame) -> dict[str, int]:
        pruned = materialize(
            clean_posts(posts, dropped_columns), join_path(output, split)
        )
        log.info(
            "The %s month keeps %d of %d columns",
            split,
            len(pruned.columns),
            len(posts.columns),
        )
        return dict(count_nulls(pruned).collect())

    null_counts = run_concurrently(
        spark,
        [partial(prune_split, "train", train), partial(prune_split, "test", test)],
    )
    report_rows = [
        (*row, *(counts.get(row.column_name) for counts in null_counts))
        for row in verdicts
    ]
    report_schema = f"{verdicts_df.schema.toNullable().toDDL()}, train_nulls_left bigint, test_nulls_left bigint"
    return materialize(
        create_local_dataframe(spark, report_rows, report_schema),
        join_path(output, "report"),
    )
