"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecast.frames import quoted


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id, replacing null text with an empty string."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def text_version() -> Column:
    """Hash ``text`` to distinguish texts that share a ``doc_id``, so a cut applies only to the text it was found in."""
    return F.hash("text")


def join_texts(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for the documents in ``requests``, collecting its other columns in array ``wanted``.

    The documents are shuffled exactly as in :func:`apply_cuts`, so Spark can reuse the exchange within a query.
    """
    fields = F.struct(*[name for name in requests.columns if name != "doc_id"])
    joined = _join_doc_lists(
        docs,
        requests.groupBy("doc_id").agg(F.collect_list(fields).alias("items")),
        "inner",
    )
    # ``items`` is never empty. Referencing the full row prevents column pruning, which would break exchange reuse.
    text = F.when(F.size("items") > 0, F.col("text")).otherwise(
        F.col("row").cast("string")
    )
    return joined.select("doc_id", text.alias("text"), F.col("items").alias("wanted"))


def apply_cuts(
    docs: DataFrame, cuts: DataFrame, output_columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace ``output_columns`` on every document with a non-null id, preserving its other columns.

    ``cuts`` has ``doc_id``, ``version`` (see :func:`text_version`) and disjoint ``[start, stop)`` ranges.
    ``output_columns`` may reference ``text`` and ``cuts``, the document's sorted and possibly empty array of ranges.
    """
    cuts_by_doc = cuts.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop", "version")).alias("items")
    )
    matching_cuts = let(
        text_version(),
        lambda version: F.filter("items", lambda cut: cut["version"] == version),
    )
    ranges = F.sort_array(
        F.transform(matching_cuts, lambda cut: cut.dropFields("version"))
    )
    columns = {name.lower(): F.col("row")[name].alias(name) for name in docs.columns}
    columns |= {name: expr.alias(name) for name, expr in output_columns.items()}
    doc_cuts = F.when(F.col("items").isNotNull(), ranges).otherwise(F.array())
    return (
        _join_doc_lists(docs, cuts_by_doc, "left")
        .withColumn("cuts", doc_cuts)
        .select(*columns.values())
    )


def map_uncut_segments(
    size: Column, segment_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``segment_fn(1-based position, length)`` to each segment of ``[0, size)`` not covered by ``cuts``."""
    starts = F.concat(F.array(F.lit(0)), F.col("cuts")["stop"])
    stops = F.concat(F.col("cuts")["start"], F.array(size))
    return F.zip_with(
        starts, stops, lambda start, stop: segment_fn(start + 1, stop - start)
    )


def total_cut_length() -> Column:
    """Return the total length of the ranges in ``cuts``."""
    return F.aggregate(
        "cuts", F.lit(0).cast("long"), lambda acc, cut: acc + cut["stop"] - cut["start"]
    )


def _join_doc_lists(docs: DataFrame, items_by_doc: DataFrame, how: str) -> DataFrame:
    """Join documents with a non-null id to their lists, returning ``doc_id``, ``text``, the full ``row`` and ``items``."""
    docs_with_id = docs.filter(F.col("doc_id").isNotNull()).alias("docs")
    row = F.struct(*[F.col(f"docs.{quoted(name)}") for name in docs.columns])
    joined = docs_with_id.join(
        items_by_doc.alias("lists"), F.col("docs.doc_id") == F.col("lists.doc_id"), how
    )
    return joined.select("docs.doc_id", "docs.text", row.alias("row"), "lists.items")
