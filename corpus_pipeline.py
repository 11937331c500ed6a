"""Corpus pipeline: language identification, line/document/passage deduplication, and sequence packing.

Each stage consumes the previous stage's output. All stages except the last preserve the input columns.
Empty input produces empty output. See each operator's docstring for edge-case handling.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.llm.language_id import fit_language_model
from scorecast.llm.line_dedup import remove_repeated_chunks
from scorecast.llm.queries import packing_plan
from scorecast.llm.simhash import drop_near_duplicates
from scorecast.llm.substring_dedup import remove_repeated_passages
from scorecast.session import build_session
from scorecast.sources.scratch import materialize
from scorecast.sources.tables import Tables


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents it cannot identify.

    A document is dropped if its text is null or has no letters, or if no language has a probability
    above 0.5. Documents are not dropped just for being unlabelled.
    """
    return fit_language_model(docs).keep_identified(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate blocks of lines, dropping documents that have a null id or lose all their text."""
    return _apply_text_removal(docs, remove_repeated_chunks, "removed_lines")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, dropping documents that have a null id or lose all their text."""
    return _apply_text_removal(docs, remove_repeated_passages, "removed_bytes")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text is treated as empty."""
    return packing_plan(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = Tables(spark, sf_dir).read("documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def _apply_text_removal(
    docs: DataFrame, remove_fn: Callable[[DataFrame], DataFrame], removed_col: str
) -> DataFrame:
    """Apply ``remove_fn``, drop documents it leaves blank, and update ``n_chars`` if that column exists.

    Other columns are temporarily renamed by position so that columns added by ``remove_fn`` cannot overwrite them.
    """
    aliases = [
        name if name in ("doc_id", "text", "n_chars") else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    is_unchanged = F.col(removed_col) == 0
    trimmed_df = remove_fn(docs.toDF(*aliases)).filter(
        is_unchanged | F.col("text").rlike(r"\S")
    )
    if "n_chars" in aliases:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        trimmed_df = trimmed_df.withColumn(
            "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(length)
        )
    return trimmed_df.select(*aliases).toDF(*docs.columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packing plan"
    )
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data).write.parquet(options.output)
