"""Tests for word lookup tables that are too large to inline in a query plan."""

from scorecast.frames import create_local_dataframe
from scorecast.operators.entities import NameFinder
from scorecast.operators.words import WordLookup
from scorecast.sources.scratch import materialize
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows


def test_large_lookup_with_small_file_size_is_not_broadcast(spark, small_broadcast):
    padding = "x" * 500
    names_df = spark.range(2000, numPartitions=1).selectExpr(
        f"concat('{padding}', id) AS word", "id AS value"
    )
    df = create_local_dataframe(
        spark, [([f"{padding}7", "other"],)], "words array<string>"
    )
    result_df = WordLookup(materialize(names_df, "names"), max_inline=10).with_values(
        df, "words", "values"
    )
    assert "Broadcast" not in get_physical_plan(result_df)
    assert collect_rows(result_df, "values") == [([7, None],)]


def test_join_lookup_preserves_value_order_and_input_columns(spark):
    lookup_df = create_local_dataframe(
        spark, [("a", [1, 2]), ("b", [])], "word string, value array<int>"
    )
    word_lists = [["x", "a", None, "x", "b", "a", "x"], ["a"], ["x"], [], None]
    schema = "_row int, _text string, _hits int, words array<string>"
    df = create_local_dataframe(
        spark, [(i, "own", 1, words) for i, words in enumerate(word_lists)] * 2, schema
    )
    inline_df, joined_df = (
        WordLookup(lookup_df, limit).with_values(df, "words", "values")
        for limit in (10, 0)
    )
    assert joined_df.dtypes == inline_df.dtypes
    assert collect_rows(joined_df.orderBy("_row")) == collect_rows(
        inline_df.orderBy("_row")
    )


def test_entity_lookup_does_not_materialize_passthrough_columns(spark, monkeypatch):
    posts_df = create_local_dataframe(
        spark, [("down the red river", 3), (None, 4)] * 2, "title string, score int"
    )
    finder = NameFinder.fit(
        posts_df,
        "title",
        create_local_dataframe(spark, [("Red River",)], "name string"),
    )
    materialized_columns = set()
    finder.listed_names.max_inline = 0

    def materialize_spy(df, purpose):
        materialized_columns.update(df.columns)
        return materialize(df, purpose)

    monkeypatch.setattr("scorecast.operators.words.materialize", materialize_spy)
    assert_same_rows(
        finder.with_entity_count(posts_df, "title"),
        [("down the red river", 3, 1), (None, 4, None)] * 2,
    )
    assert materialized_columns and not materialized_columns & {"title", "score"}
