"""Fallback source search for passages that the earliest occurrence of their MinHash pair does not account for.

An occurrence is a row of ``signature``, ``doc_id`` and the range of start positions, ``first`` to ``last``, that have
both MinHashes. A query document is one with occurrences that still need a source.

Skewed signatures: one common phrase can give a large share of the corpus the same signature. To avoid comparing those
occurrences pairwise, each selects ``probes``: enough of its rarest shingles that a source containing none of them
cannot remove any more words there.

Variants of one template have no rare shingles, but their pairs are not materialized either. Sources are partitioned
into blocks, and a document queries each block once, however many of its occurrences match there.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scorecast.llm.arrays import (
    count_range_coverage,
    distances_to_previous,
    expand_ranges,
    lengths_to_offsets,
    run_bounds,
    text_batch_slices,
)
from scorecast.llm.block_search import (
    LINK_ARROW_SCHEMA,
    TEXT_KEY_FIELDS,
    BLOCK_QUERY_SCHEMA,
    search_block,
    visits_of,
)
from scorecast.llm.bundles import (
    BUNDLE_SCHEMA,
    HELD_RECORDS,
    assign_buckets,
    bundle_by_bucket,
    coalesce_record_arrays,
    serialize_records,
    build_records,
    deserialize_records,
)
from scorecast.llm.corpus import text_version, join_texts
from scorecast.llm.passage_match import PassageRule
from scorecast.llm.shingles import shingle_hashes_of
from scorecast.operators.joins import join_lookup
from scorecast.sources.scratch import materialize

# Target occurrences per tile. Tiling a signature's occurrences lets a few be searched before the rest.
HOLDERS_PER_TILE = 32
# Target bytes on each side (sources and queries) of one cogroup.
BLOCK_BYTES = 1 << 20
# Among equally rare shingles, prefer probes at this stride. A near duplicate rarely lacks all of them.
PROBE_STRIDE = 4
# Bin width, in shingle positions, for the range join between a document's occurrences and its shingles.
BLOCK_SHINGLES = 256
# Target bytes of text per document bucket (``home``). Each bucket looks up each distinct shingle once.
DOC_BUCKET_BYTES = 2 << 20
PROBED_SCHEMA = "doc_id long, version int, signature long, first int, last int, probes array<long>, matches long"
CONTEXT_SCHEMA = (
    "doc_id long, version int, text string, home long, size long, near binary, shingles binary, back binary, "
    "digests array<long>, held array<struct<signature long, first int, last int>>"
)
OCCURRENCE_TYPE = pa.struct(
    {"signature": pa.int64(), "first": pa.int32(), "last": pa.int32()}
)
QUERY_DOC_SCHEMA = pa.schema(
    TEXT_KEY_FIELDS
    | {"held": pa.list_(OCCURRENCE_TYPE), "back": pa.binary(), "others": pa.binary()}
)
SHINGLE_USAGE_DTYPE = np.dtype(
    [(name, "<i8") for name in ("shingle", "owner", "latest", "uses", "home")]
)


def filter_by_doc_ids(df: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``doc_ids``. The ids are materialized first so a small set avoids a shuffle."""
    return df.join(
        materialize(doc_ids.select("doc_id").distinct(), "named"), "doc_id", "semi"
    )


def build_contexts(
    texts: DataFrame, occurrences: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return each ``text`` with its occurrences (``held``), their context ``shingles`` and the contexts' ``digests``.

    For every shingle in the text, ``near`` flags whether it is in a context, and ``back`` is the distance to its
    previous occurrence in the text. ``size`` is the number of ``shingles``. ``near``, ``shingles`` and ``back`` are
    serialized as binary.
    """
    docs = join_texts(texts, occurrences.select("doc_id", "signature", "first", "last"))
    contexts = docs.withColumn("version", text_version()).mapInArrow(
        partial(_build_context_batches, rule), CONTEXT_SCHEMA
    )
    return materialize(contexts, "surroundings")


def build_query_docs(
    contexts: DataFrame, doc_ids: DataFrame, spans: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the documents in ``doc_ids`` with their unresolved occurrences in ``held`` (see :func:`filter_unresolved`).

    ``others`` counts the other uses of each shingle that appears in an earlier document, and is 0 for the rest.
    Partial counts from each document bucket are aggregated by shingle bucket, then shuffled back as totals.
    """
    # Every shingle bucket sends totals to every document bucket, so use as few as memory allows.
    buckets = math.ceil((contexts.agg(F.sum("size")).first()[0] or 1) / HELD_RECORDS)
    usage = contexts.select("home", "doc_id", "shingles").mapInArrow(
        partial(_bundle_shingle_usage, buckets), BUNDLE_SCHEMA
    )
    totals = (
        usage.groupBy("bucket")
        .applyInArrow(_aggregate_shingle_usage, BUNDLE_SCHEMA)
        .groupBy("bucket")
    )
    doc_buckets = _with_cuts(
        filter_by_doc_ids(contexts.drop("text", "digests", "size"), doc_ids), spans
    ).groupBy("home")

    def build_bucket_queries(docs: pa.Table, usage_bundles: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _filter_unresolved_batches(rule, _attach_usage_counts(docs, usage_bundles)),
            QUERY_DOC_SCHEMA,
        )

    return materialize(
        doc_buckets.cogroup(totals).applyInArrow(
            build_bucket_queries, from_arrow_schema(QUERY_DOC_SCHEMA)
        ),
        "open-places",
    )


def filter_unresolved(
    query_docs: DataFrame, spans: DataFrame, rule: PassageRule
) -> DataFrame:
    """Keep only the query occurrences where a source could still add to the ``spans`` found so far."""
    return materialize(
        _with_cuts(query_docs, spans).mapInArrow(
            partial(_filter_unresolved_batches, rule), query_docs.schema
        ),
        "open-places",
    )


def deduplicate_sources(contexts: DataFrame, query_docs: DataFrame) -> DataFrame:
    """Return one ``source`` per distinct passage for each queried signature, with its assigned ``tile``."""
    occurrences = contexts.select(
        "doc_id", F.inline(F.arrays_zip("held", "digests"))
    ).select("*", "held.*")
    occurrences = _filter_queried_holders(occurrences.drop("held"), query_docs)
    sources = occurrences.groupBy("signature", "digests").agg(
        F.min(F.struct("doc_id", "first", "last")).alias("source")
    )
    sources = materialize(sources, "distinct-holders")
    tile_counts = materialize(
        sources.groupBy("signature").agg(
            F.ceil(F.count("*") / HOLDERS_PER_TILE).alias("tiles")
        ),
        "sizes",
    )
    with_tile_counts = join_lookup(sources, tile_counts, ["signature"], "inner")
    return materialize(
        with_tile_counts.select(
            "signature", F.pmod("digests", "tiles").alias("tile"), "source"
        ),
        "dealt-holders",
    )


def narrow_by_probes(
    query_docs: DataFrame,
    sources: DataFrame,
    contexts: DataFrame,
    spans: DataFrame,
    rule: PassageRule,
) -> tuple[DataFrame, DataFrame]:
    """Give queries and sources one signature per probe wherever the probes are more selective than the MinHash pair."""
    hot_signatures = materialize(
        sources.groupBy("signature").count().where(F.col("count") > HOLDERS_PER_TILE),
        "crowded",
    )
    if hot_signatures.isEmpty():
        return query_docs, sources
    doc_key = ["doc_id", "version"]
    unique_docs = query_docs.dropDuplicates(doc_key)
    probe_input = _with_cuts(unique_docs, spans).join(
        filter_by_doc_ids(contexts, query_docs).select(*doc_key, "near", "shingles"),
        doc_key,
    )
    occurrences = materialize(
        probe_input.mapInArrow(partial(_build_probe_batches, rule), PROBED_SCHEMA),
        "probed-places",
    )
    occurrences = join_lookup(occurrences, hot_signatures, ["signature"])
    use_probes = F.col("matches") < F.col("count")
    signatures = F.when(
        use_probes, F.transform("probes", lambda probe: F.xxhash64("signature", probe))
    )
    rekeyed = occurrences.withColumn(
        "signature", F.explode(signatures.otherwise(F.array("signature")))
    )
    rekeyed = rekeyed.groupBy(*doc_key).agg(
        F.collect_set(F.struct("signature", "first", "last")).alias("held")
    )
    query_docs = materialize(
        unique_docs.drop("held").join(rekeyed, doc_key).select(*query_docs.columns),
        "narrowed-places",
    )
    sources = sources.unionByName(
        _expand_sources_by_probe(sources, contexts, occurrences.where(use_probes), rule)
    )
    return query_docs, materialize(
        _filter_queried_holders(sources, query_docs).distinct(), "narrowed-holders"
    )


def partition_sources(sources: DataFrame, texts: DataFrame) -> DataFrame:
    """Assign each source ``text`` to exactly one ``block``, listing its occurrences and their ``tile`` in ``held``.

    Documents are keyed by the earliest source they share a signature with, which colocates variants of a passage.
    """
    families = materialize(
        sources.groupBy("signature").agg(F.min("source.doc_id").alias("family")),
        "families",
    )
    occurrences = join_lookup(sources, families, ["signature"], "inner").select(
        "source.*", "signature", "tile", "family"
    )
    source_docs = join_texts(
        filter_by_doc_ids(texts, sources.select("source.*")), occurrences
    ).withColumnRenamed("wanted", "held")
    source_docs = source_docs.withColumns(
        {"family": F.array_min("held.family"), "size": F.octet_length("text")}
    )
    source_docs = materialize(source_docs, "source-texts")
    with_salt_counts = join_lookup(
        source_docs, _count_salt_buckets(source_docs, "family"), ["family"], "inner"
    )
    return materialize(
        with_salt_counts.select(
            "doc_id",
            "text",
            "held",
            F.xxhash64("family", _salt_column()).alias("block"),
        ),
        "tiles",
    )


def links_to_tiles(
    query_docs: DataFrame,
    tiles: DataFrame,
    start_tile: int,
    stop_tile: int,
    texts: DataFrame,
    spans: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Search earlier sources in tiles ``[start_tile, stop_tile)`` and return additional spans with their ``source_id``."""
    tiles = tiles.withColumn(
        "held",
        F.filter(
            "held",
            lambda occurrence: occurrence.tile.between(start_tile, stop_tile - 1),
        ),
    )
    block_index = tiles.select(
        "block",
        "doc_id",
        F.explode(F.array_distinct("held.signature")).alias("signature"),
    )
    block_index = block_index.groupBy("signature", "block").agg(
        F.min("doc_id").alias("earliest")
    )
    block_index = block_index.groupBy("signature").agg(
        F.collect_list(F.struct("block", "earliest")).alias("blocks")
    )
    block_index = materialize(block_index, "filled-tiles")
    occurrences = join_lookup(
        query_docs.select("doc_id", F.inline("held")),
        block_index,
        ["signature"],
        "inner",
    )
    occurrences = occurrences.withColumn(
        "blocks",
        F.filter("blocks", lambda block: block.earliest < F.col("doc_id")).block,
    )
    query_texts = _with_cuts(
        join_texts(texts, occurrences).withColumn("version", text_version()), spans
    )
    block_queries = materialize(
        query_texts.mapInArrow(
            partial(visits_of, rule), from_arrow_schema(BLOCK_QUERY_SCHEMA)
        ),
        "visits",
    )

    def search(queries: pa.Table, sources: pa.Table) -> pa.Table:
        return search_block(rule, queries, sources)

    salt_counts = _count_salt_buckets(block_queries, "block")
    block_queries = join_lookup(
        block_queries, salt_counts, ["block"], "inner"
    ).withColumn("part", _salt_column())
    block_sources = tiles.where(F.size("held") > 0).join(salt_counts, "block")
    block_sources = block_sources.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    block_queries, block_sources = (
        df.drop("parts").groupBy("block", "part")
        for df in (block_queries, block_sources)
    )
    return block_queries.cogroup(block_sources).applyInArrow(
        search, from_arrow_schema(LINK_ARROW_SCHEMA)
    )


def _count_salt_buckets(df: DataFrame, group_col: str) -> DataFrame:
    """Compute the number of salt buckets (``parts``) for each group from its total ``size``."""
    return materialize(
        df.groupBy(group_col).agg(F.ceil(F.sum("size") / BLOCK_BYTES).alias("parts")),
        "parts",
    )


def _salt_column() -> Column:
    return F.pmod(F.xxhash64("doc_id"), "parts")


def _explode_shingles(contexts: DataFrame) -> DataFrame:
    shingles = contexts.select("doc_id", "near", "shingles")
    return shingles.mapInArrow(
        _explode_shingle_batches, "doc_id long, positions long, shingles long"
    )


def _with_cuts(query_docs: DataFrame, spans: DataFrame) -> DataFrame:
    removed_spans = spans.groupBy("doc_id", "version").agg(
        F.collect_list(F.array("low", "high")).alias("cuts")
    )
    return query_docs.join(removed_spans, ["doc_id", "version"], "left").withColumn(
        "cuts", F.flatten("cuts")
    )


def _filter_queried_holders(occurrences: DataFrame, query_docs: DataFrame) -> DataFrame:
    queried_signatures = materialize(
        query_docs.select(F.explode("held.signature").alias("signature")).distinct(),
        "sought",
    )
    return join_lookup(occurrences, queried_signatures, ["signature"], "left_semi")


def _expand_sources_by_probe(
    sources: DataFrame, contexts: DataFrame, occurrences: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return one row per nearby probe for each source that shares a signature with ``occurrences``."""
    probes = materialize(
        occurrences.select(F.explode("probes").alias("shingles")).distinct(), "probes"
    )
    signatures = materialize(
        occurrences.select("signature").distinct(), "probed-signatures"
    )
    candidates = join_lookup(sources, signatures, ["signature"], "left_semi").select(
        "*", "source.doc_id"
    )
    shingles = join_lookup(
        _explode_shingles(filter_by_doc_ids(contexts, candidates)),
        probes,
        ["shingles"],
        "left_semi",
    )

    def to_block(position: Column) -> Column:
        return F.floor(position / BLOCK_SHINGLES)

    blocks = shingles.groupBy("doc_id", to_block(F.col("positions")).alias("block"))
    blocks = blocks.agg(F.collect_set("shingles").alias("probes"))
    # Index each block under every block where an overlapping source window can start, so a source joins only on its first.
    lookback_blocks = math.ceil(
        (7 * rule.min_words + rule.min_shingles) / BLOCK_SHINGLES
    )
    blocks = blocks.withColumn(
        "opening", F.explode(F.sequence(F.col("block") - lookback_blocks, "block"))
    )
    blocks = blocks.groupBy("doc_id", "opening").agg(
        F.collect_list(F.struct("block", "probes")).alias("blocks")
    )
    first_block = to_block(F.col("source.first") - 3 * rule.min_words)
    last_block = to_block(F.col("source.last") + 4 * rule.min_words)
    candidates = candidates.withColumn("opening", first_block).join(
        blocks, ["doc_id", "opening"]
    )
    blocks_in_window = F.filter("blocks", lambda entry: entry.block <= last_block)
    matches = candidates.withColumn(
        "probe", F.explode(F.array_distinct(F.flatten(blocks_in_window.probes)))
    )
    return matches.select(
        F.xxhash64("signature", "probe").alias("signature"), "tile", "source"
    )


def _build_context_batches(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in text_batch_slices(batch["text"], DOC_BUCKET_BYTES)
    ):
        hashes = shingle_hashes_of(
            docs["text"].cast(pa.large_binary()).fill_null(b"").to_pylist(),
            rule.shingle_words,
        )
        shingles, offsets = np.concatenate(hashes).view(np.int64), lengths_to_offsets(
            np.array([len(doc_hashes) for doc_hashes in hashes])
        )
        start_ranges, range_offsets = _extract_start_ranges(docs["wanted"])
        doc_starts, doc_stops = (
            np.repeat(bounds, np.diff(range_offsets))[:, None]
            for bounds in (offsets[:-1], offsets[1:])
        )
        ranges = (
            doc_starts
            + start_ranges
            + [-rule.min_words, rule.min_words + rule.min_shingles]
        ).clip(doc_starts, doc_stops)
        digests = [
            xxhash.xxh3_64_intdigest(shingles[start:stop]) >> 1
            for start, stop in zip(*ranges.T.tolist())
        ]
        in_context = count_range_coverage(ranges, len(shingles)) > 0
        context_offsets = lengths_to_offsets(in_context)[offsets]
        columns = {name: docs[name] for name in ("doc_id", "version", "text")} | {
            "home": pa.repeat(docs["doc_id"][0], len(docs)),
            "size": np.diff(context_offsets),
            "near": serialize_records(in_context, offsets),
            "shingles": serialize_records(shingles[in_context], context_offsets),
            "back": serialize_records(
                np.concatenate(
                    [distances_to_previous(doc_hashes) for doc_hashes in hashes]
                ),
                offsets,
            ),
            "digests": pa.ListArray.from_arrays(
                range_offsets.astype(np.int32), pa.array(digests, pa.int64())
            ),
            "held": docs["wanted"],
        }
        yield pa.record_batch(columns)


def _explode_shingle_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in text_batch_slices(batch["shingles"], DOC_BUCKET_BYTES)
    ):
        (in_context, bounds), (shingles, offsets) = deserialize_records(
            docs["near"], bool
        ), deserialize_records(docs["shingles"], np.int64)
        doc_ids, doc_starts = (
            np.repeat(values, np.diff(offsets))
            for values in (docs["doc_id"].to_numpy(), bounds[:-1])
        )
        yield pa.record_batch(
            [doc_ids, np.flatnonzero(in_context) - doc_starts, shingles],
            ["doc_id", "positions", "shingles"],
        )


def _bundle_shingle_usage(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_buckets = (
        docs[start:stop]
        for docs in batches
        for start, stop in pairwise(run_bounds(docs["home"].to_numpy()))
    )
    return (
        bundle_by_bucket(usage, assign_buckets(usage["shingle"], buckets))
        for usage in coalesce_record_arrays(map(_count_shingle_usage, doc_buckets))
    )


def _count_shingle_usage(home: pa.RecordBatch) -> np.ndarray:
    """Pre-aggregate a document bucket to one record per distinct shingle, limiting skew from common shingles."""
    shingles, offsets = deserialize_records(home["shingles"], np.int64)
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_ids = np.repeat(home["doc_id"].to_numpy(), np.diff(offsets))[order]
    bounds = run_bounds(shingles)
    min_doc_ids, max_doc_ids = (
        ufunc.reduceat(doc_ids, bounds[:-1]) for ufunc in (np.minimum, np.maximum)
    )
    return build_records(
        SHINGLE_USAGE_DTYPE,
        shingles[bounds[:-1]],
        min_doc_ids,
        max_doc_ids,
        np.diff(bounds),
        home["home"][0].as_py(),
    )


def _aggregate_shingle_usage(bundles: pa.Table) -> pa.Table:
    """Bundle each shingle's earliest document and total count for the document buckets where a later document has it."""
    usage, _ = deserialize_records(bundles["records"], SHINGLE_USAGE_DTYPE)
    usage = usage.take(np.argsort(usage["shingle"]))
    bounds = run_bounds(usage["shingle"])
    for name, ufunc in {"owner": np.minimum, "uses": np.add}.items():
        usage[name] = np.repeat(
            ufunc.reduceat(usage[name], bounds[:-1]), np.diff(bounds)
        )
    usage = usage.compress(usage["owner"] < usage["latest"])
    return pa.Table.from_batches([bundle_by_bucket(usage, usage["home"])])


def _attach_usage_counts(
    doc_bucket: pa.Table, usage_bundles: pa.Table
) -> Iterator[pa.RecordBatch]:
    totals, _ = deserialize_records(usage_bundles["records"], SHINGLE_USAGE_DTYPE)
    for docs in doc_bucket.to_batches() if len(totals) else []:
        (in_context, bounds), (shingles, offsets) = deserialize_records(
            docs["near"], bool
        ), deserialize_records(docs["shingles"], np.int64)
        indices = (
            pc.index_in(shingles, pa.array(totals["shingle"])).fill_null(-1).to_numpy()
        )
        seen = (indices >= 0) & (
            totals["owner"][indices]
            < np.repeat(docs["doc_id"].to_numpy(), np.diff(offsets))
        )
        usage_counts = np.zeros(len(in_context), np.int64)
        usage_counts[in_context] = seen * (totals["uses"][indices] - 1)
        yield docs.append_column(
            "others", serialize_records(usage_counts, bounds)
        ).filter(np.diff(lengths_to_offsets(seen)[offsets]) > 0)


def _filter_unresolved_batches(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in filter(len, batches):
        masks = [
            _find_unresolved_ranges(
                rule, start_ranges, np.flatnonzero(usage_counts), *rest
            )
            for start_ranges, usage_counts, *rest in _iter_query_docs(docs)
        ]
        counts = np.array([np.count_nonzero(mask) for mask in masks])
        unresolved = docs["held"].flatten().filter(np.concatenate(masks))
        unresolved_by_doc = pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), unresolved
        )
        columns = [
            docs["doc_id"],
            docs["version"],
            unresolved_by_doc,
            docs["back"],
            docs["others"],
        ]
        yield pa.record_batch(columns, schema=QUERY_DOC_SCHEMA).filter(counts > 0)


def _iter_query_docs(docs: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Iterate over each query document's start ranges and its ``others``, ``back`` and ``cuts`` arrays."""
    removed_spans = docs["cuts"].flatten().to_numpy().reshape(-1, 2)
    columns = [
        _extract_start_ranges(docs["held"]),
        deserialize_records(docs["others"], np.int64),
        deserialize_records(docs["back"], np.int32),
    ]
    columns.append(
        (
            removed_spans,
            lengths_to_offsets(
                docs["cuts"].value_lengths().fill_null(0).to_numpy() // 2
            ),
        )
    )
    return zip(
        *[
            [values[start:stop] for start, stop in pairwise(offsets.tolist())]
            for values, offsets in columns
        ]
    )


def _find_unresolved_ranges(
    rule: PassageRule,
    start_ranges: np.ndarray,
    seen_positions: np.ndarray,
    prev_distances: np.ndarray,
    removed_spans: np.ndarray,
) -> np.ndarray:
    """Flag start ranges with a window containing a retained shingle that could belong to a repeated passage.

    A partly removed window already has a source, so it stays unresolved only if it could be a near duplicate by
    itself. In repetitive text a few seen shingles fill most positions, but similarity counts distinct shingles. A
    range is therefore also resolved if, by that measure, no source could remove a word in its search window.
    """
    size = max(start_ranges.max() + rule.min_shingles, seen_positions.max() + 1)
    seen = np.bincount(seen_positions, minlength=size) > 0
    retained = count_range_coverage(removed_spans, size + rule.shingle_words - 1) == 0

    def rolling_sum(values: np.ndarray, window: int) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[window:] - prefix_sums[:-window]

    removable = (
        seen
        & (count_range_coverage(rule.possible_ranges(seen), size) > 0)
        & (rolling_sum(retained, rule.shingle_words) > 0)
    )
    if not removable.any():
        return np.zeros(len(start_ranges), bool)
    fully_retained = rolling_sum(retained, rule.min_words) == rule.min_words
    meets_threshold = (
        rolling_sum(seen, rule.min_shingles) >= rule.similarity * rule.min_shingles
    )
    unresolved_cumsum = lengths_to_offsets(
        (rolling_sum(removable, rule.min_shingles) > 0)
        & (fully_retained | meets_threshold)
    )
    unresolved = (
        unresolved_cumsum[start_ranges[:, 1] + 1]
        > unresolved_cumsum[start_ranges[:, 0]]
    )
    if not (unresolved.any() and prev_distances.any()):
        return unresolved
    candidate_mask = rule.possible_as_sets(
        np.bincount(seen_positions, minlength=len(prev_distances)) > 0, prev_distances
    )
    return unresolved & _reaches_uncut_word(
        rule, start_ranges, candidate_mask, removed_spans
    )


def _reaches_uncut_word(
    rule: PassageRule,
    start_ranges: np.ndarray,
    candidate_mask: np.ndarray,
    removed_spans: np.ndarray,
) -> np.ndarray:
    """Flag start ranges whose search window contains a retained word of a candidate shingle."""
    num_words = len(candidate_mask) + rule.shingle_words - 1
    covered = (
        count_range_coverage(
            np.flatnonzero(candidate_mask)[:, None] + [0, rule.shingle_words], num_words
        )
        > 0
    )
    removable_cumsum = lengths_to_offsets(
        covered & (count_range_coverage(removed_spans, num_words) == 0)
    )
    low, high = (
        (start_ranges + [-rule.min_words, 2 * rule.min_words]).clip(0, num_words).T
    )
    return removable_cumsum[high] > removable_cumsum[low]


def _build_probe_batches(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in batches:
        for row, (
            occurrences,
            (start_ranges, usage_counts, prev_distances, removed_spans),
        ) in enumerate(zip(docs["held"], _iter_query_docs(docs))):
            mask_bytes, shingle_bytes = (
                docs[name][row].as_py() for name in ("near", "shingles")
            )
            shingles = np.zeros(len(prev_distances), np.int64)
            shingles[np.frombuffer(mask_bytes, bool)] = np.frombuffer(
                shingle_bytes, np.int64
            )
            indices, counts, probes = map(
                np.concatenate,
                zip(
                    *_select_probes(
                        rule, start_ranges, usage_counts, prev_distances, removed_spans
                    )
                ),
            )
            offsets = lengths_to_offsets(counts)
            rows = np.full(len(indices), row)
            columns = [
                docs["doc_id"].take(rows),
                docs["version"].take(rows),
                *occurrences.values.take(indices).flatten(),
            ]
            columns.append(
                pa.ListArray.from_arrays(offsets.astype(np.int32), shingles[probes])
            )
            columns.append(np.diff(lengths_to_offsets(usage_counts[probes])[offsets]))
            yield pa.record_batch(
                columns,
                [
                    "doc_id",
                    "version",
                    "signature",
                    "first",
                    "last",
                    "probes",
                    "matches",
                ],
            )


def _select_probes(
    rule: PassageRule,
    start_ranges: np.ndarray,
    usage_counts: np.ndarray,
    prev_distances: np.ndarray,
    removed_spans: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield groups of occurrence indices with their probe counts and probe positions.

    ``usage_counts`` holds the number of other uses of each shingle. Shingles are excluded rarest first. Once the
    remaining ones cannot remove a word in an occurrence's search window, those excluded there become its probes.
    """
    ranks = np.where(
        usage_counts > 0,
        2 * np.frexp(usage_counts)[1]
        + (np.arange(len(usage_counts)) % PROBE_STRIDE > 0),
        0,
    )
    windows = start_ranges + [-rule.min_words, 2 * rule.min_words]
    pending = np.arange(len(start_ranges))
    eligible = None
    for rank in np.union1d(ranks, [0]):
        remaining = ranks > rank
        candidate_mask = (
            count_range_coverage(rule.possible_ranges(remaining), len(remaining)) > 0
        )
        if candidate_mask.any() and prev_distances.any():
            candidate_mask &= rule.possible_as_sets(remaining, prev_distances)
        eligible = candidate_mask & remaining if eligible is None else eligible
        has_removable = _reaches_uncut_word(
            rule, start_ranges[pending], candidate_mask, removed_spans
        )
        excluded = np.flatnonzero(eligible & ~remaining)
        low, high = np.searchsorted(excluded, windows[pending[~has_removable]]).T
        yield pending[~has_removable], high - low, excluded[
            expand_ranges(low, high - low)
        ]
        if not len(pending := pending[has_removable]):
            return


def _extract_start_ranges(occurrences: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``first`` and ``last`` start position of every occurrence, and per-document offsets into them."""
    start_ranges = np.column_stack(
        [occurrences.flatten().field(name).to_numpy() for name in ("first", "last")]
    )
    return start_ranges, lengths_to_offsets(occurrences.value_lengths().to_numpy())
