"""Exploratory analysis of one month of posts: the data for every figure, ready for any plotting tool."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecast.frames import KEY_COLUMNS
from scorecast.functions.calendar import calendar_columns
from scorecast.operators.cleaning import clean_posts
from scorecast.operators.correlation import correlate
from scorecast.operators.distributions import (
    BOX_MEASURES,
    box_figures,
    box_outliers,
    histogram,
    scatter_density,
    scores_by_key,
)
from scorecast.schema import FLAGS, LABEL
from scorecast.session import run_concurrently
from scorecast.sources.files import join_path
from scorecast.sources.tables import materialize

RESPONSE_COLUMNS = (*FLAGS, "num_comments", LABEL)
NUMERIC_COLUMNS = ("created_utc", *RESPONSE_COLUMNS)

SOURCE_KINDS = ("author", "domain")
CATEGORY_KINDS = ("subreddit", "subreddit_type", "day_of_week", "hour")
OUTLIER_KINDS = (*SOURCE_KINDS, "subreddit")


@dataclass(frozen=True)
class Exploration:
    """The output tables of one exploration. ``boxes``, ``outliers`` and ``scatter`` are partitioned by figure."""

    correlation: DataFrame
    pairwise_correlation: DataFrame
    histogram: DataFrame
    scatter: DataFrame
    boxes: DataFrame
    outliers: DataFrame

    def numbers(self) -> DataFrame:
        """Return the data for all figures in long format: ``figure``, ``item``, ``measure`` and ``amount``."""
        boxes = self.boxes.unpivot(
            list(KEY_COLUMNS), list(BOX_MEASURES), "measure", "amount"
        )
        projections = [
            (self.correlation, "'correlation'", "column_x", "column_y", "r"),
            (
                self.pairwise_correlation,
                "'pairwise_correlation'",
                "column_x",
                "column_y",
                "r",
            ),
            (self.histogram, "'histogram'", "score_from", "'post_count'", "post_count"),
            (
                self.scatter,
                "'scatter_' || x_column",
                "x_from",
                "score_from",
                "post_count",
            ),
            (boxes, "'box_' || key_kind", "key_value", "measure", "amount"),
        ]
        tables = [
            table.selectExpr(
                figure, f"string({item})", f"string({measure})", f"double({amount})"
            )
            for table, figure, item, measure, amount in projections
        ]
        return reduce(DataFrame.union, tables).toDF(
            "figure", "item", "measure", "amount"
        )


def explore(raw_posts: DataFrame, output: str) -> Exploration:
    """Clean one month of raw posts and overwrite each figure's table under ``output``."""
    posts = clean_posts(raw_posts).withColumns(calendar_columns(F.col("created_utc")))

    def write_box_plot_tables() -> tuple[DataFrame, DataFrame]:
        box_stats = box_figures(
            scores_by_key(posts, SOURCE_KINDS + CATEGORY_KINDS), KEY_COLUMNS
        )
        boxes = materialize(box_stats, join_path(output, "boxes"), ["key_kind"])
        selected_boxes = boxes.filter(F.col("key_kind").isin(*OUTLIER_KINDS))
        outliers = box_outliers(
            scores_by_key(posts, OUTLIER_KINDS), selected_boxes, KEY_COLUMNS
        )
        return boxes, materialize(outliers, join_path(output, "outliers"), ["key_kind"])

    *tables, box_tables = run_concurrently(
        posts.sparkSession,
        [
            lambda: materialize(
                correlate(posts, RESPONSE_COLUMNS, complete_rows=True),
                join_path(output, "correlation"),
            ),
            lambda: materialize(
                correlate(posts, NUMERIC_COLUMNS),
                join_path(output, "pairwise_correlation"),
            ),
            lambda: materialize(histogram(posts), join_path(output, "histogram")),
            lambda: materialize(
                scatter_density(posts), join_path(output, "scatter"), ["x_column"]
            ),
            write_box_plot_tables,
        ],
    )
    return Exploration(*tables, *box_tables)
