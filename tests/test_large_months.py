"""Tests that titles in a large monthly table are never broadcast, regardless of its column count."""

import pytest
from scorecast.operators.translation import translate, get_translation_upserts
from tests.helpers import get_physical_plan

ROWS = 20_000


@pytest.fixture(scope="module")
def wide(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("wide") / "posts")
    padding_columns = [f"'' AS short_{i}" for i in range(60)]
    spark.range(ROWS).selectExpr(
        "id", "sha2(string(id), 512) AS title", *padding_columns
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def translations(spark):
    columns = (
        "sha2(string(id), 512) AS source_text",
        "'old' AS translated_text",
        "timestamp(0) AS fetched_at",
    )
    return spark.range(5 * ROWS).selectExpr(*columns)


def test_wide_table_is_translated_without_broadcast(
    wide, translations, small_broadcast
):
    translated_df = translate(wide, translations)
    assert "Broadcast" not in get_physical_plan(translated_df)
    assert translated_df.filter("title_translated = 'old'").count() == ROWS


def test_large_upsert_does_not_broadcast_source_texts(
    wide, translations, small_broadcast
):
    reply_columns = (
        "'new' AS translated_text",
        "'de' AS source_lang",
        "timestamp(1) AS fetched_at",
    )
    upserts_df = get_translation_upserts(
        translations,
        wide.selectExpr("id AS request_id", "title AS source_text", *reply_columns),
    )
    assert "LeftSemi" not in get_physical_plan(upserts_df)
    assert upserts_df.filter("action = 'updated'").count() == ROWS
