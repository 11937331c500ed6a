"""Exact deduplication by content hash and byte comparison, using only DataFrame operations."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecast.llm.corpus import select_texts_with_id
from scorecast.operators.joins import join_lookup
from scorecast.sources.scratch import materialize

WHITE_SPACE = " \t\n\v\f\r"
# Duplicate groups are salted into slices of about this many rows, so no task receives an entire large group.
SLICE_ROWS = 50_000


def find_exact_duplicates(
    docs: DataFrame, hash_bytes: int = 16, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text without
    whitespace) for every row. Each group keeps the document with the most code points, breaking ties by smallest id.

    Rows are grouped by the first ``hash_bytes`` of the digest. Only rows that share a hash are compared byte
    for byte. That comparison determines the groups, so a hash collision never merges different texts.

    Null, empty and blank texts form one group. Rows without an id are dropped. Duplicate input rows are
    counted and returned once per occurrence, each with the same result.
    """
    texts = select_texts_with_id(docs)
    content = remove_white_space(F.col("text"))
    digests = materialize(
        texts.select("doc_id", F.unhex(F.sha2(content, 256)).alias("digest")), "digests"
    )
    hashed = digests.withColumn("hash", F.substring("digest", 1, hash_bytes))
    shared_hashes = (
        hashed.groupBy("hash")
        .agg(F.count("*").alias("sharing"))
        .filter(F.col("sharing") > 1)
    )
    doc_counts = materialize(
        join_lookup(hashed, materialize(shared_hashes, "shared-hashes"), ["hash"])
        .groupBy("doc_id")
        .agg(
            F.greatest(F.max("sharing"), F.count("*")).alias("sharing"),
            F.first("digest").alias("digest"),
        ),
        "hash-groups",
    )
    unique_docs = doc_counts.filter(F.col("sharing") == 1).select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.col("sharing").alias("group_size"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
    candidates = texts.join(
        doc_counts.filter(F.col("sharing") > 1).drop("digest"), "doc_id"
    ).select(
        "doc_id",
        F.length("text").alias("length"),
        content.alias("content"),
        F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("sharing") / slice_rows)).alias(
            "slice"
        ),
    )
    return unique_docs.unionByName(_group_by_content(candidates)).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def remove_white_space(text: Column) -> Column:
    """Remove ASCII whitespace. Literal replacements operate on bytes and are faster than a regex."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def _group_by_content(candidates: DataFrame) -> DataFrame:
    """Group candidates by exact content in two stages: within each slice, then across slices.

    Only per-slice aggregates enter the second stage. Its results are joined back to each slice's members.
    """
    sort_key = F.struct((-F.col("length")).alias("brevity"), "doc_id")
    slices = candidates.groupBy("content", "slice").agg(
        F.min(sort_key).alias("best"),
        F.count("*").alias("size"),
        F.collect_list("doc_id").alias("members"),
    )
    slices = materialize(
        slices.withColumn("slice", F.monotonically_increasing_id()), "slices"
    )
    groups = slices.groupBy("content").agg(
        F.min("best")["doc_id"].alias("keep_id"),
        F.sum("size").alias("group_size"),
        F.sha2("content", 256).alias("text_sha256"),
        F.collect_list("slice").alias("slices"),
    )
    slice_results = groups.select(
        F.explode("slices").alias("slice"), "keep_id", "group_size", "text_sha256"
    )
    joined = slices.select("slice", "members").join(slice_results, "slice")
    return joined.select(
        F.explode("members").alias("doc_id"), "keep_id", "group_size", "text_sha256"
    )
