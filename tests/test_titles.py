"""Tests for word lookups, hashed term counts, embeddings, named entity counts and SQL functions."""

from collections import Counter
from itertools import permutations
from uuid import uuid4

import numpy as np
import pytest

from scorecast.frames import create_local_dataframe
from scorecast.operators import embeddings as embedding_steps
from scorecast.operators.embeddings import Embeddings
from scorecast.operators.entities import NameFinder
from scorecast.operators.features import Featurizer
from scorecast.operators.sql_functions import register_feature_functions
from scorecast.operators.words import Lexicon, StopWords
from scorecast.queries import titles
from scorecast.sources.scratch import materialize
from scorecast.sources.tables import Tables
from tests import brute_force
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.sample_data import odd_tables

inline_or_joined = pytest.mark.parametrize(
    "max_inline", [100, 1], ids=["inline", "joined"]
)


def sentences_frame(spark, sentences):
    return create_local_dataframe(
        spark, enumerate(sentences), "place int, words array<string>"
    )


def both_months() -> list[tuple[str, dict]]:
    return [
        (split, post)
        for split in ("train", "test")
        for post in odd_tables()[f"posts_{split}"]
    ]


@inline_or_joined
def test_sentiment_and_stop_word_removal(spark, max_inline):
    entries = [("up", 1.0), ("flat", 0.0), ("odd", None), ("Down", -1.0)]
    lexicon_df = create_local_dataframe(spark, entries, "token string, polarity double")
    stop_words = StopWords(
        create_local_dataframe(
            spark, [("UP",), ("up",), ("a",), ("odd ",)], "word string"
        ),
        max_inline,
    )
    sentences = [["up", "odd", "flat", "up", "odd"], ["down"], ["down"], [], None]
    sentiment_df = Lexicon(lexicon_df, max_inline).with_sentiment(
        sentences_frame(spark, sentences), "words", "mood"
    )
    assert sorted(
        collect_rows(
            stop_words.remove(sentiment_df, "words", "kept"), "place", "mood", "kept"
        )
    ) == [
        (0, 2 / 3, ["odd", "flat", "odd"]),
        (1, 0.0, ["down"]),
        (2, 0.0, ["down"]),
        (3, 0.0, []),
        (4, None, None),
    ]


def test_small_lookup_tables_avoid_shuffle_and_scans_prune_columns(spark, odd_dir):
    plan = get_physical_plan(titles.title_sentiment(spark, odd_dir))
    assert "hashpartitioning" not in plan
    assert plan.count("ReadSchema: struct<id:string,title:string>") == 2


@inline_or_joined
def test_sql_functions_match_operators(spark, odd_dir, max_inline):
    tables = Tables(spark, odd_dir)
    register_feature_functions(tables.translations, Lexicon(tables.lexicon, max_inline))
    query = """
        SELECT id, english_title(title), sentiment(english_title(title)), url_entropy(url), digit_count(url) FROM {p}"""
    features_df = Featurizer(tables.translations, tables.lexicon).transform(
        tables.train
    )
    expected = collect_rows(
        features_df,
        "id",
        "title_translated",
        "title_sentiment",
        "entropy",
        "no_of_digits",
    )
    assert_same_rows(spark.sql(query, p=tables.train), expected)


def test_hashed_counts_and_tf_idf_match_brute_force_on_edge_cases(spark, odd_dir):
    def build_expected_rows(feature_fn) -> list[tuple]:
        rows = [
            (split, post, [None] * 15 if post["title"] is None else feature_fn(post))
            for split, post in both_months()
        ]
        return [(split, post["id"], *features) for split, post, features in rows]

    expected_counts = build_expected_rows(
        lambda post: brute_force.hashed_counts(post["title"], odd_tables())
    )
    assert_same_rows(titles.title_hashed_counts(spark, odd_dir), expected_counts)
    assert_same_rows(
        titles.title_tf_idf(spark, odd_dir),
        build_expected_rows(brute_force.fit_tf_idf(odd_tables())),
    )


def test_title_vector_is_mean_of_word_vectors(spark, odd_dir, spread_small_inputs):
    def get_content_words(post: dict) -> list[str]:
        return brute_force.content_words(post["title"], odd_tables())

    vocab = {
        token: (count, vector)
        for token, count, *vector in collect_rows(titles.word_vectors(spark, odd_dir))
    }
    titled_posts = [
        post for post in odd_tables()["posts_train"] if post["title"] is not None
    ]
    assert {token: count for token, (count, _) in vocab.items()} == Counter(
        sum(map(get_content_words, titled_posts), [])
    )

    def compute_expected_features(post: dict) -> list:
        if post["title"] is None:
            return [None] * 7
        words = get_content_words(post)
        vectors = [vocab[word][1] for word in words if word in vocab]
        return [
            len(words),
            len(vectors),
            *(np.sum([[0.0] * 5, *vectors], axis=0) / max(len(words), 1)).tolist(),
        ]

    expected = [
        (split, post["id"], *compute_expected_features(post))
        for split, post in both_months()
    ]
    assert_same_rows(titles.title_vectors(spark, odd_dir), expected)


def test_embedding_of_single_occurrence_word_is_learned_from_context(spark):
    pets = ["cat", "dog", "bird"]
    finance = ["tax", "loan", "bank"]
    sentences = [pets, finance] * 30 + [
        ["cat", "axolotl", "dog"],
        ["tax", "tontine", "loan"],
        ["alone"],
        [],
        None,
    ]
    embeddings = Embeddings.fit(sentences_frame(spark, sentences), "words")
    vectors = {
        token: np.array(vector)
        for token, _, *vector in collect_rows(embeddings.as_columns())
    }
    assert (
        set(vectors) == {*pets, *finance, "axolotl", "tontine", "alone"}
        and not vectors.pop("alone").any()
    )
    unit_vectors = {
        token: vector / np.linalg.norm(vector) for token, vector in vectors.items()
    }
    assert (
        unit_vectors["axolotl"] @ unit_vectors["bird"]
        > 0.5
        > 0
        > unit_vectors["axolotl"] @ unit_vectors["bank"]
    )
    assert (
        unit_vectors["tontine"] @ unit_vectors["bank"]
        > 0.5
        > 0
        > unit_vectors["tontine"] @ unit_vectors["bird"]
    )
    embedded_df = embeddings.transform(
        sentences_frame(spark, [["cat", "unknown", "tontine"], ["tax"], [], None]),
        "words",
    )
    v1_by_token = {token: vector[0] for token, vector in vectors.items()}
    expected = [
        (3, 2, (v1_by_token["cat"] + v1_by_token["tontine"]) / 3),
        (1, 1, v1_by_token["tax"]),
        (0, 0, 0.0),
        (None,) * 3,
    ]
    assert_same_rows(embedded_df.select("token_count", "known_count", "v1"), expected)


def test_tiling_reduces_row_count_and_preserves_positive_gradients(spark, monkeypatch):
    monkeypatch.setattr(embedding_steps, "TILE_PAIRS", 100)
    rng = np.random.default_rng(1)
    sentences, (word_vectors, context_vectors) = rng.integers(
        30, size=(200, 4)
    ), rng.normal(size=(2, 30, 5))
    expected = np.zeros((30, 5))
    for word, context in (
        pair for sentence in sentences for pair in permutations(sentence, 2)
    ):
        expected[word] += context_vectors[context] / (
            1 + np.exp(word_vectors[word] @ context_vectors[context])
        )
    pairs_df = embedding_steps._count_pairs(
        sentences_frame(spark, sentences.astype(str).tolist()), "words", 5
    )
    tiles_df = materialize(embedding_steps._tile_pairs(pairs_df), "tiles")
    assert (
        tiles_df.select("tile").distinct().count() > 3
        and tiles_df.count() < pairs_df.count() / 3
    )
    vector_rows = zip(
        map(str, range(30)), word_vectors.tolist(), context_vectors.tolist()
    )
    vectors_df = create_local_dataframe(
        spark, vector_rows, "token string, own array<double>, context array<double>"
    )
    gradients = dict(
        collect_rows(embedding_steps._positive_gradients(tiles_df, vectors_df, 5))
    )
    assert np.array([gradients[str(word)] for word in range(30)]) == pytest.approx(
        expected
    )


def test_training_step_shuffles_only_tile_words_vectors_and_gradients(
    spark, monkeypatch, no_broadcast
):
    sc, shuffle_counts = spark.sparkContext, []

    def materialize_and_count_shuffles(df, purpose):
        job_group_id = uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        materialized_df = materialize(df, purpose)
        sc.setLocalProperty("spark.jobGroup.id", None)
        # Each shuffle runs as a separate job; subtract one for the final write job.
        shuffle_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(job_group_id)) - 1
        )
        return materialized_df

    monkeypatch.setattr(embedding_steps, "materialize", materialize_and_count_shuffles)
    Embeddings.fit(
        sentences_frame(spark, [["cat", "dog", "bird"], ["tax", "loan"]] * 5),
        "words",
        steps=2,
    )
    assert shuffle_counts[-1] == 3


@pytest.fixture
def one_common_word(spark, monkeypatch) -> Embeddings:
    monkeypatch.setattr(embedding_steps, "COMMON_WORDS", 1)
    vectors = [("common", 9, [1.0]), ("rare", 1, [4.0])]
    return Embeddings(
        1,
        create_local_dataframe(
            spark, vectors, "token string, occurrences long, vector array<double>"
        ),
    )


def test_mean_vector_combines_common_rare_and_unknown_words(
    spark, one_common_word, no_broadcast
):
    sentences_df = sentences_frame(
        spark, [["common", "rare", "new", "common"], ["rare"], ["new"], [], None]
    )
    expected = [
        (0, 4, 3, 1.5),
        (1, 1, 1, 4.0),
        (2, 1, 0, 0.0),
        (3, 0, 0, 0.0),
        (4, None, None, None),
    ]
    assert_same_rows(
        one_common_word.transform(sentences_df, "words").drop("words"), expected
    )


def test_transform_preserves_columns_and_duplicate_rows_without_collect_list(
    spark, one_common_word
):
    input_df = create_local_dataframe(
        spark, [(7, ["rare", "common"])] * 3, "score int, words array<string>"
    )
    embedded_df = one_common_word.transform(input_df, "words")
    assert "collect_list" not in get_physical_plan(embedded_df)
    assert collect_rows(embedded_df) == [(7, ["rare", "common"], 2, 2, 2.5)] * 3


def test_dropped_words_column_is_pruned_before_shuffle(
    spark, one_common_word, no_broadcast
):
    embedded_df = one_common_word.transform(
        sentences_frame(spark, [["rare", "common"]]), "words"
    ).drop("words")
    assert "ReadSchema: struct<place:int,_row:bigint,_length:int>" in get_physical_plan(
        embedded_df
    )


def test_cooccurring_words_have_higher_cosine_similarity(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    frequent_word_rows = collect_rows(
        titles.word_vectors(spark, data_dir).filter("occurrences >= 100")
    )
    texts = collect_rows(
        titles.title_tokens(spark, data_dir).filter("split = 'train'").dropna(),
        "title_stopwords_removed",
    )
    word_to_index = {row[0]: index for index, row in enumerate(frequent_word_rows)}
    doc_term_matrix = np.zeros((len(texts), len(word_to_index)), dtype=np.float32)
    for row, (text,) in enumerate(texts):
        doc_term_matrix[
            row, [word_to_index[word] for word in text.split() if word in word_to_index]
        ] = 1
    cooccurrences = doc_term_matrix.T @ doc_term_matrix
    is_related = cooccurrences > 2 * np.outer(
        cooccurrences.diagonal(), cooccurrences.diagonal()
    ) / len(texts)
    vectors = np.array([row[2:] for row in frequent_word_rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    off_diagonal = ~np.eye(len(word_to_index), dtype=bool)
    assert (
        similarities[is_related & off_diagonal].mean()
        > similarities[~is_related & off_diagonal].mean() + 0.05
    )


@inline_or_joined
def test_entities_are_detected_from_capitalization_training_data_and_name_list(
    spark, max_inline
):
    train_titles = [
        "Storm reaches Lisbon tonight",
        "A walk through New York",
        "The storm has passed",
        "What a storm",
    ]
    train_titles += [
        "Prices fall as a minister quits",
        "Warnings repeated, but nobody listens",
        "Another win for Okonkwo",
    ]
    train_titles += ["Why the flights never made it"]
    expected_counts = {
        "Okonkwo visits New York": 2,
        "Storm reaches the coast": 0,
        "Repeated warnings ignored": 0,
        "Flights to Oslo, Lisbon and Ulan Bator resume": 3,
        "Storm Reaches Lisbon Tonight": 1,
        "The Fall of Lisbon": 1,
        "OKONKWO QUITS": 1,
        'It ended. "Nobody knows why," I said': 0,
        "Hailstones reach the coast": 0,
        "Lisbon wakes early": 1,
        "Prices rise": 0,
        "the red river bank holiday": 1,
        "red river, red sea and RED RIVER": 2,
        "Bank holiday in Oslo": 2,
        "sailing down the Red River Valley": 1,
        "": 0,
        None: None,
    }
    names_df = create_local_dataframe(
        spark,
        zip(["Red  River", "red river bank", "bank holiday", ",", "", None]),
        "name string",
    )
    finder = NameFinder.fit(
        create_local_dataframe(
            spark, [(title,) for title in train_titles], "title string"
        ),
        "title",
        names_df,
    )
    for lookup in (finder.name_words, finder.listed_names, finder.listed_lengths):
        lookup.max_inline = max_inline
    test_df = create_local_dataframe(
        spark, [(title,) for title in expected_counts], "title string"
    )
    result_df = finder.with_entity_count(test_df, "title", "names")
    assert dict(collect_rows(result_df)) == expected_counts


def test_entity_count_handles_skewed_titles_when_name_list_is_joined(
    spark, no_broadcast
):
    posts_df = create_local_dataframe(
        spark,
        [("down the red river", score) for score in range(40)],
        "title string, score int",
    )
    finder = NameFinder.fit(
        posts_df,
        "title",
        create_local_dataframe(spark, [("Red River",)], "name string"),
    )
    finder.listed_lengths.max_inline = 0
    assert_same_rows(
        finder.with_entity_count(posts_df, "title"),
        [(*post, 1) for post in collect_rows(posts_df)],
    )


def test_title_entity_counts_match_brute_force(spark, odd_dir):
    expected = [
        (
            split,
            post["id"],
            (
                None
                if post["title"] is None
                else brute_force.name_count(post["title"], odd_tables())
            ),
        )
        for split, post in both_months()
    ]
    assert_same_rows(titles.title_entity_counts(spark, odd_dir), expected)


def test_stop_list_audit_compares_default_and_supplied_lists(spark, odd_dir):
    tokenized_titles = [
        brute_force.tokens(post["title"], odd_tables())
        for _, post in both_months()
        if post["title"] is not None
    ]
    flags_by_word = {
        "the": (True, True),
        "a": (True, True),
        "t": (True, True),
        "of": (True, False),
        "and": (True, False),
    }
    expected = [
        (
            word,
            *flags,
            sum(tokens.count(word) for tokens in tokenized_titles),
            sum(word in tokens for tokens in tokenized_titles),
        )
        for word, flags in flags_by_word.items()
    ]
    assert_same_rows(titles.default_stop_list_audit(spark, odd_dir), expected)
