"""Corpus-wide deduplication of line blocks by content-defined chunking, using only DataFrame operations."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecast.llm.corpus import (
    apply_cuts,
    map_uncut_segments,
    total_cut_length,
    select_texts_with_id,
    let,
    text_version,
    join_texts,
)
from scorecast.operators.joins import join_lookup
from scorecast.sources.scratch import materialize

# Force a chunk boundary after this many lines if the rolling hash finds none, e.g. in a run of identical lines.
MAX_CHUNK_LINES = 8
LOCATION_COLUMNS = ["doc_id", "version", "lines"]

FollowsPredicate = Callable[[Column, Column], Column]


def remove_repeated_chunks(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Remove the chunks found by :func:`find_repeated_chunks` from each ``text``, and add ``removed_lines``.

    Other columns and texts without duplicates, including null and empty ones, are unchanged. A text made up
    entirely of repeated chunks becomes empty. Rows without an id are dropped. Duplicate input rows are treated
    as one document: they are not deduplicated against each other, and all get the same result.
    """
    remaining_lines = let(
        _split_lines(),
        lambda lines: F.flatten(
            map_uncut_segments(
                F.size(lines), lambda start, length: F.slice(lines, start, length)
            )
        ),
    )
    text = F.when(F.size("cuts") > 0, F.array_join(remaining_lines, "\n")).otherwise(
        F.col("text")
    )
    return apply_cuts(
        docs,
        find_repeated_chunks(docs, hash_bits),
        {"text": text, "removed_lines": total_cut_length()},
    )


def find_repeated_chunks(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Find every block of two or more lines that exactly duplicates an earlier one.

    The earlier block is either in a document with a smaller id or entirely above it in the same document.
    Returns ``doc_id``, ``version`` and the zero-based line range ``[start, stop)``. Blank lines are neither
    hashed nor compared. Hashes, truncated to ``hash_bits``, only determine chunk boundaries.

    Duplicate chunks are matched whole. A block may not align with chunk boundaries, so the remaining chunks
    and the boundaries between chunks are then compared as line pairs. This makes the result independent of
    the boundaries.
    """
    chunks = materialize(
        _build_chunks(_find_recurring_lines(docs, hash_bits)), "chunks"
    )
    version_chunks = let(
        text_version(),
        lambda version: F.filter("wanted", lambda chunk: chunk["version"] == version),
    )

    def with_content(lines: Column) -> Column:
        def extract_content(chunk: Column) -> Column:
            return F.array_join(
                F.transform(
                    chunk["lines"], lambda line_number: F.get(lines, line_number)
                ),
                "\n",
            )

        return F.transform(
            version_chunks,
            lambda chunk: chunk.withField("content", extract_content(chunk)),
        )

    contents = join_texts(docs, chunks).select(
        "doc_id", F.inline(let(_split_lines(), with_content))
    )
    flagged_chunks = _flag_later_occurrences(
        contents, LOCATION_COLUMNS, _is_disjoint_from_first
    )
    duplicate_pairs = find_later_occurrences(
        _explode_line_pairs(
            flagged_chunks.filter("NOT later").select("place.*", "content")
        ),
        LOCATION_COLUMNS,
        _is_disjoint_from_first,
    )
    return _merge_line_ranges(
        flagged_chunks.filter("later").select("place.*").union(duplicate_pairs)
    )


def find_later_occurrences(
    df: DataFrame,
    location_columns: Sequence[str],
    follows: FollowsPredicate = operator.gt,
) -> DataFrame:
    """Return each location that ``follows`` the first location with byte-identical ``content``."""
    return (
        _flag_later_occurrences(df, location_columns, follows)
        .filter("later")
        .select("place.*")
    )


def _flag_later_occurrences(
    df: DataFrame, location_columns: Sequence[str], follows: FollowsPredicate
) -> DataFrame:
    """Return each location (``place``), a duplicate flag (``later``) and, for non-duplicates, the ``content``.

    Rows are first grouped by content within each partition, which resolves all but the partition's first location.
    Only that one is compared across partitions, so even a hot key contributes just one row per partition.
    """
    location = F.struct(*location_columns)
    by_partition = df.withColumn("task", F.spark_partition_id()).groupBy(
        "content", "task"
    )
    by_partition = by_partition.agg(
        F.min(location).alias("smallest"), F.collect_set(location).alias("places")
    )
    is_local_duplicate = follows(F.col("place"), F.col("smallest"))
    locations = by_partition.withColumn("place", F.explode("places")).select(
        "place",
        F.when(~is_local_duplicate, F.col("content")).alias("content"),
        F.when(is_local_duplicate, F.col("task")).alias("settled_in"),
    )
    first_location = F.min("place").over(Window.partitionBy("content", "settled_in"))
    return locations.withColumn(
        "later",
        F.col("settled_in").isNotNull() | follows(F.col("place"), first_location),
    )


def _is_disjoint_from_first(place: Column, smallest: Column) -> Column:
    """Check that ``place`` shares no line with the first occurrence, ``smallest``, which must stay intact."""
    is_other_doc = (place["doc_id"] != smallest["doc_id"]) | (
        place["version"] != smallest["version"]
    )
    return is_other_doc | (F.array_min(place["lines"]) > F.array_max(smallest["lines"]))


def _explode_line_pairs(chunks: DataFrame) -> DataFrame:
    def build_pairs(line_texts: Column) -> Column:
        def build_pair(start: Column) -> Column:
            content = F.array_join(F.slice(line_texts, start, 2), "\n")
            return F.struct(
                F.slice("lines", start, 2).alias("lines"), content.alias("content")
            )

        return F.transform(F.sequence(F.lit(1), F.size("lines") - 1), build_pair)

    return chunks.select(
        "doc_id", "version", F.inline(let(F.split("content", "\n"), build_pairs))
    )


def _merge_line_ranges(locations: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id", "version").orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        locations.withColumns(
            {"start": F.array_min("lines"), "stop": F.array_max("lines") + 1}
        )
        .withColumn("opens", F.col("start") > previous_max_stop)
        .withColumn("block", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "version", "block")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("block")
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _find_recurring_lines(docs: DataFrame, hash_bits: int) -> DataFrame:
    """Find lines whose ``hash`` occurs more than once, with their ``line`` number and ``rank`` among non-blank lines."""

    def hash_line(line: Column, line_number: Column) -> Column:
        digest = F.shiftrightunsigned(F.xxhash64(line), 64 - hash_bits)
        return F.struct(
            line_number.alias("line"), F.when(_is_non_blank(line), digest).alias("hash")
        )

    non_blank_lines = F.filter(
        F.transform(_split_lines(), hash_line), lambda entry: entry["hash"].isNotNull()
    )
    lines = select_texts_with_id(docs).select(
        "doc_id", text_version().alias("version"), non_blank_lines.alias("filled")
    )
    lines = materialize(lines.distinct(), "line-hashes").select(
        "*", F.posexplode("filled").alias("rank", "entry")
    )
    lines = lines.select("doc_id", "version", "rank", "entry.*")
    hash_counts = lines.groupBy("hash").count()
    recurring_hashes = materialize(
        hash_counts.filter(F.col("count") > 1).select("hash"), "recurring-lines"
    )
    return join_lookup(lines, recurring_hashes, ["hash"], "left_semi")


def _build_chunks(lines: DataFrame) -> DataFrame:
    """Split each run of recurring lines into chunks of two or more ``lines``, plus the line pair at each boundary.

    A unique line cannot be part of a repeated chunk, so it always ends a run. Within a run, a boundary falls
    between two lines if their rolling hash is lower than that of the previous and next pairs. It therefore
    depends on only four lines, and shifts with them when text is inserted elsewhere.
    """
    doc_window = Window.partitionBy("doc_id", "version").orderBy("rank")
    previous_hash = F.lag("hash").over(doc_window)
    rotated_hash = F.shiftleft(previous_hash, 1).bitwiseOR(
        F.shiftrightunsigned(previous_hash, 63)
    )
    is_adjacent = F.lag("rank").over(doc_window) == F.col("rank") - 1
    rolling_hash = F.col("rolling")
    is_local_min = (rolling_hash < F.lag(rolling_hash).over(doc_window)) & (
        rolling_hash < F.lead(rolling_hash).over(doc_window)
    )
    segments = (
        lines.withColumn(
            "rolling", F.when(is_adjacent, rotated_hash.bitwiseXOR(F.col("hash")))
        )
        .withColumn("above", F.when(is_adjacent, F.lag("line").over(doc_window)))
        .withColumn("opens", rolling_hash.isNull() | is_local_min)
        .withColumn("stretch", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "version", "stretch")
        .agg(
            F.sort_array(F.collect_list("line")).alias("lines"),
            F.min_by("above", "line").alias("above"),
        )
        .filter(F.size("lines") > 1)
    )
    line_count = F.size("lines")
    first = F.col("first")
    chunks = segments.withColumn(
        "first", F.explode(F.sequence(F.lit(0), line_count - 2, F.lit(MAX_CHUNK_LINES)))
    )
    last = (
        F.when(first + MAX_CHUNK_LINES > line_count - 2, line_count).otherwise(
            first + MAX_CHUNK_LINES
        )
        - 1
    )
    previous_line = F.when(first > 0, F.get("lines", first - 1)).otherwise(
        F.col("above")
    )
    boundary_pair = F.when(
        previous_line.isNotNull(), F.array(previous_line, F.get("lines", first))
    )
    chunk_and_boundary = F.array_compact(
        F.array(F.slice("lines", first + 1, last - first + 1), boundary_pair)
    )
    return chunks.select(
        "doc_id", "version", F.explode(chunk_and_boundary).alias("lines")
    )
