"""Tests for the intermediate data that the text feature comparison writes to disk."""

from scorecast.models import validation
from scorecast.queries import models
from tests.helpers import get_physical_plan


def test_embeddings_read_only_words_column_from_compressed_training_data(
    spark, odd_dir, monkeypatch
):
    fit_calls = []
    original_fit = validation.Embeddings.fit
    monkeypatch.setattr(
        validation.Embeddings,
        "fit",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    assert models.text_feature_regression(spark, odd_dir).count() == 3
    ((train_df, words_column),) = fit_calls
    assert f"ReadSchema: struct<{words_column}:array<string>>" in get_physical_plan(
        train_df.select(words_column)
    )
    assert all(file.endswith(".zstd.parquet") for file in train_df.inputFiles())
