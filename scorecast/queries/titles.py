"""Text feature queries over the English titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.frames import repartition_small_input, union_splits
from scorecast.functions.text import length_columns, sentiment_label
from scorecast.operators.distributions import box_figures
from scorecast.operators.embeddings import Embeddings
from scorecast.operators.entities import NameFinder
from scorecast.operators.features import (
    CONTENT_WORDS,
    TOKENS,
    Featurizer,
    with_content_words,
    with_tokens,
)
from scorecast.operators.term_weights import (
    InverseFrequencies,
    count_columns,
    with_hashed_counts,
)
from scorecast.operators.translation import translate
from scorecast.operators.words import StopWords, compare_stop_lists, word_scores
from scorecast.queries.sql_parts import FEATURED_POSTS
from scorecast.sources.scratch import checkpoint
from scorecast.sources.tables import Tables


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each English title's space-separated lowercase tokens, with and without stop words."""
    tables = Tables(spark, data_dir)
    token_cols = [
        F.array_join(name, " ").alias(name) for name in (TOKENS, CONTENT_WORDS)
    ]
    return _with_words(tables.both_months, tables).select("split", "id", *token_cols)


TITLE_TOKENS_SQL = f"""
    SELECT split, id, array_to_string(tokens, ' ') AS title_tokenized,
           array_to_string(content_words, ' ') AS title_stopwords_removed
    FROM {FEATURED_POSTS}"""


def default_stop_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the title tokens removed by the default English stop word list and by the supplied list."""
    tables = Tables(spark, data_dir)
    stop_lists = {
        "by_default": StopWords.english(spark),
        "by_supplied": StopWords(tables.stop_words),
    }
    return compare_stop_lists(
        with_tokens(tables.both_months, tables.translations), TOKENS, stop_lists
    )


def title_length_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each English title's word count, length and mean word length."""
    tables = Tables(spark, data_dir)
    length_cols = length_columns(F.col("title_translated"))
    return (
        translate(tables.both_months, tables.translations)
        .withColumns(length_cols)
        .select("split", "id", *length_cols)
    )


TITLE_LENGTH_FEATURES_SQL = f"SELECT split, id, word_count, length_of_title, avg_word_length FROM {FEATURED_POSTS}"


def title_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each English title's sentiment as its mean word polarity."""
    tables = Tables(spark, data_dir)
    sentiment_df = Featurizer(tables.translations, tables.lexicon).with_sentiment(
        tables.both_months
    )
    return sentiment_df.select("split", "id", "title_sentiment")


TITLE_SENTIMENT_SQL = f"SELECT split, id, title_sentiment FROM {FEATURED_POSTS}"


def score_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median score of negative, neutral and positive titles per subreddit."""
    tables = Tables(spark, data_dir)
    featurizer = Featurizer(tables.translations, tables.lexicon)
    posts = featurizer.with_sentiment(tables.train.dropna(subset=["title", "score"]))
    stats_df = box_figures(
        posts.withColumn("mood", sentiment_label(F.col("title_sentiment"))),
        ["subreddit", "mood"],
    )
    return stats_df.selectExpr(
        "subreddit", "mood", "post_count", "mean_score", "median AS median_score"
    )


SCORE_BY_SENTIMENT_SQL = f"""
    SELECT subreddit,
           CASE WHEN title_sentiment > 1e-9 THEN 'positive' WHEN title_sentiment < -1e-9 THEN 'negative'
                ELSE 'neutral' END AS mood,
           count(*) AS post_count, avg(score) AS mean_score, median(score) AS median_score
    FROM {FEATURED_POSTS} WHERE split = 'train' AND title IS NOT NULL AND score IS NOT NULL GROUP BY ALL"""


def token_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean post score for each token in the training titles, excluding stop words."""
    tables = Tables(spark, data_dir)
    return word_scores(_with_words(tables.train, tables), CONTENT_WORDS)


TOKEN_MEAN_SCORES_SQL = f"""
    SELECT token, count(*) AS post_count,
           sum(len(list_filter(content_words, lambda word: word = token)))::BIGINT AS occurrences,
           avg(score) AS mean_score
    FROM (SELECT *, unnest(list_distinct(content_words)) AS token FROM {FEATURED_POSTS} WHERE split = 'train')
    GROUP BY token"""


def title_hashed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's term frequencies, hashed into 15 buckets."""
    tables = Tables(spark, data_dir)
    counts_df = with_hashed_counts(
        _with_words(tables.both_months, tables), CONTENT_WORDS
    )
    return counts_df.select("split", "id", *count_columns())


def title_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's hashed TF-IDF features, with IDF weights fitted on the training set."""
    counts_df = checkpoint(title_hashed_counts(spark, data_dir))
    idf_model = InverseFrequencies.fit(counts_df.filter("split = 'train'"))
    return idf_model.transform(counts_df).select("split", "id", *idf_model.columns)


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a five-dimensional embedding for each word in the training titles."""
    return Embeddings.fit(
        _training_titles(Tables(spark, data_dir)), CONTENT_WORDS
    ).as_columns()


def title_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each train and test title by averaging word embeddings fitted on the training set."""
    tables = Tables(spark, data_dir)
    train_df = _training_titles(tables)
    test_df = _with_words(tables.test, tables).select("id", CONTENT_WORDS)
    embeddings = Embeddings.fit(train_df, CONTENT_WORDS)
    return embeddings.transform(union_splits(train_df, test_df), CONTENT_WORDS).drop(
        CONTENT_WORDS
    )


def title_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the named entities in each English title, detected by gazetteer lookup or capitalisation."""
    tables = Tables(spark, data_dir)
    titles = translate(
        repartition_small_input(tables.both_months), tables.translations
    ).select("split", "id", "title_translated")
    return (
        learn_names(tables)
        .with_entity_count(titles, "title_translated")
        .drop("title_translated")
    )


def learn_names(tables: Tables) -> NameFinder:
    """Fit a :class:`NameFinder` on the known entity names and the English training titles."""
    translated_df = translate(
        repartition_small_input(tables.train), tables.translations
    )
    return NameFinder.fit(translated_df, "title_translated", tables.entity_names)


def _training_titles(tables: Tables) -> DataFrame:
    return checkpoint(_with_words(tables.train, tables).select("id", CONTENT_WORDS))


def _with_words(posts: DataFrame, tables: Tables) -> DataFrame:
    return with_content_words(
        with_tokens(posts, tables.translations), StopWords(tables.stop_words)
    )
