"""The models' input features and their order in the feature vector."""

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecast.operators.categories import Vocabulary
from scorecast.schema import FLAGS, LABEL

# The model inputs before and after the subreddit indicators.
LEADING_INPUTS = (
    "whitelist_status_all_ads",
    "subreddit_type_archived",
    "avg_word_length",
    "brand_safe",
    "can_gild",
    "entropy",
    "hour",
    "is_crosspostable",
    "length_of_title",
    "no_follow",
    "no_of_digits",
    "num_comments",
    "over_18",
    "whitelist_status_promo_adult_nsfw",
    "subreddit_type_public",
)
TRAILING_INPUTS = ("title_sentiment", "url_length", "week_day", "word_count")
MEASURED_INPUTS = LEADING_INPUTS + TRAILING_INPUTS

# If any of these fields is null, the post has a missing feature and gets no prediction.
REQUIRED_FIELDS = ("title", "url", "created_utc", "num_comments", *FLAGS)


def input_names(indicators: Sequence[str]) -> tuple[str, ...]:
    """Return the feature names in feature vector order."""
    return (*LEADING_INPUTS, *indicators, *TRAILING_INPUTS)


def is_valid_post() -> Column:
    """Return a predicate that is true when a post's label and all its required fields are non-null."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in (LABEL, *REQUIRED_FIELDS))
    )


def filter_valid_posts(posts_df: DataFrame) -> DataFrame:
    """Return the posts that are valid for training or evaluation."""
    return posts_df.filter(is_valid_post())


def assemble_features(features_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the unscaled ``features`` vector and the ``label`` to valid rows, as ``pyspark.ml`` expects them.

    The category index is one-hot encoded as a sparse vector, so the cost per row is independent of cardinality.
    """
    df = vocabulary.with_index(features_df)
    indicators = ["_indicators"] if vocabulary.levels else []
    if indicators:
        # Cardinality metadata lets the encoder skip its scan. It drops the last category, used for unseen values.
        metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(vocabulary.levels) + 1}
        }
        df = df.withMetadata(vocabulary.index_column, metadata)
        df = (
            OneHotEncoder(inputCols=[vocabulary.index_column], outputCols=indicators)
            .fit(df)
            .transform(df)
        )
    assembled_df = VectorAssembler(
        inputCols=list(input_names(indicators)), outputCol="features"
    ).transform(df)
    return assembled_df.drop("_indicators").withColumn(
        "label", F.col(LABEL).cast("double")
    )
