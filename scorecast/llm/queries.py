"""Queries that run each corpus operator with production settings on a full table from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecast.llm import bpe
from scorecast.llm.exact_dedup import find_exact_duplicates
from scorecast.llm.language_id import fit_language_model
from scorecast.llm.license_scan import find_licenses
from scorecast.llm.line_dedup import remove_repeated_chunks
from scorecast.llm.neighbours import nearest_neighbours
from scorecast.llm.packing import tokenize_and_split, pack_pieces
from scorecast.llm.simhash import find_near_duplicates
from scorecast.llm.substring_dedup import remove_repeated_passages
from scorecast.llm.tokenizing import tokenizer_path
from scorecast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_rule_index,
    apply_url_rules,
)
from scorecast.sources.tables import Tables

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# Vectors whose id is a multiple of this are used as queries in the nearest-neighbour search.
QUERY_STEP = 50

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming radius 3)."""
    components = find_near_duplicates(Tables(spark, data_dir).read("documents"))
    return components.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of 50 or more words from each document and report the removed spans."""
    return remove_repeated_passages(
        Tables(spark, data_dir).read("documents").select("doc_id", "text")
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen blocks of lines from each document."""
    return remove_repeated_chunks(
        Tables(spark, data_dir).read("documents").select("doc_id", "text")
    )


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and declared license, with a null ``license`` if it declares none."""
    docs = Tables(spark, data_dir).read("documents")
    return (
        docs.select("doc_id")
        .dropna()
        .distinct()
        .join(find_licenses(docs), "doc_id", "left")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours, by cosine similarity, of every fiftieth embedding."""
    vectors = Tables(spark, data_dir).read("embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of them. The rest are flagged ``held_out``."""
    docs = Tables(spark, data_dir).read("documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        Tables(spark, data_dir).read("documents"), tokenizer_path(BYTE_TOKENIZER)
    )
    return tokenized.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_plan(Tables(spark, data_dir).read("documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Split documents into pieces and pack them. Token ids are replaced by a checksum to avoid shuffling them."""
    pieces = tokenize_and_split(docs, tokenizer_path(WORD_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(Tables(spark, data_dir).read("documents"))


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM texts
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule. Pages that match no rule are allowed."""
    verdicts = apply_url_rules(
        Tables(spark, data_dir).read("pages"), build_rule_index(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(repr(tuple(rule)) for rule in URL_RULES)}),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
