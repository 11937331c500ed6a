"""Remove long passages that are exact or near duplicates of a passage in an earlier document or the same one.

1. For each of several hash functions, group a text's subsequences into compact windows by min-hash.
2. Join each window only to the earliest document's window with the same min-hash, avoiding an all-pairs join.
3. That document may share just one common phrase. So where two overlapping windows point to different
   source positions, join their overlap to the earliest subsequences that have both min-hashes.
4. Use an interval join to keep the regions where enough hash functions point to the same position in one source.
5. Verify these candidates by comparing their words.
6. Compare unresolved text with the other earlier documents that share its min-hash pairs, until it is removed or no
   sources remain. If there are many, compare only those containing one of the rare shingles required for a match.

A document can share two min-hashes without sharing the passage. To keep such a false positive from masking an exact
duplicate, subsequences that are still ambiguous after step 5 are compared by digest. A subsequence is ambiguous
if all its windows are shared, unless all are the earliest, in which case step 2 has linked every duplicate to it.

Repeats within a single text are found locally, without a shuffle.

There is roughly one window per four words, so windows are shuffled in bundles and stored as one row per document.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecast.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    run_bounds,
    text_batch_slices,
)
from scorecast.llm.bundles import (
    BUNDLE_SCHEMA,
    choose_bucket_count,
    assign_buckets,
    bundle_by_bucket,
    coalesce_record_arrays,
    build_records,
)
from scorecast.llm.compact_windows import build_compact_windows, permute_hashes
from scorecast.llm.corpus import (
    apply_cuts,
    map_uncut_segments,
    total_cut_length,
    select_texts_with_id,
    let,
    text_version,
    join_texts,
)
from scorecast.llm.other_sources import (
    filter_by_doc_ids,
    deduplicate_sources,
    links_to_tiles,
    narrow_by_probes,
    build_query_docs,
    filter_unresolved,
    build_contexts,
    partition_sources,
)
from scorecast.llm.own_repeats import find_self_repeats, screen_for_repeats
from scorecast.llm.passage_match import MARKED_RUN_PATTERN, PassageRule
from scorecast.llm.shingles import (
    shingle_hashes_of,
    iter_shingles,
    word_starts,
    split_words,
)
from scorecast.llm.window_links import (
    DOCUMENT_SCHEMA,
    EXTENT_BITS,
    FUNCTION_MASK,
    WINDOW_MATCH_SCHEMA,
    OVERLAP_SCHEMA,
    REGION_SCHEMA,
    WINDOW_DTYPE,
    agreed_stretches,
    by_document,
    meetings,
    overlaps_in,
)
from scorecast.operators.joins import HotKeys, join_lookup
from scorecast.sources.scratch import materialize

# At least two of four min-hashes match with probability 0.973 at similarity 0.8, and 0.996 at 0.9. These figures
# are for a minimum-length passage; for a longer one they apply to each of its parts.
HASHES = 4
AGREEING_HASHES = 2
PORTION_BYTES = 2 << 20
# Growth factor of the tile range between successive passes over additional sources.
TILE_GROWTH = 16
# Maximum tiles per signature that a text is compared with in one pass. The rest are deferred to the next pass.
PASS_TILES = 256
WORD = r"[^\x20\x09-\x0D]+"
RANGES = "start int, stop int, low int, high int"
TEXT_SCHEMA = f"doc_id long, version int, words long, spans array<struct<{RANGES}>>"
SPAN_SCHEMA = f"doc_id long, version int, {RANGES}, key long, rest long, follower long"
# A span covers the byte range ``[start, stop)``, which corresponds to the word range ``[low, high)``.
SPAN = ["doc_id", "version", "start", "stop", "low", "high"]
SOURCE = ["source_id", "source_start", "source_stop"]


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages` from each ``text``.

    Adds ``removed_bytes`` and ``removed_spans``, relative to the original text. Other columns and texts without
    repeats, including null and empty ones, are unchanged. Rows with a null id are dropped. Duplicate rows count
    as one document: they are not matched against each other, and all get the same result.
    """
    retained_segments = let(
        F.col("text").cast("binary"),
        lambda data: map_uncut_segments(
            F.length(data),
            lambda pos, size: F.substring(data, pos, size).cast("string"),
        ),
    )
    text = F.when(F.size("cuts") > 0, F.array_join(retained_segments, "")).otherwise(
        F.col("text")
    )
    output_columns = {
        "text": text,
        "removed_bytes": total_cut_length(),
        "removed_spans": F.col("cuts"),
    }
    return apply_cuts(docs, find_repeated_passages(docs, rule), output_columns)


def find_repeated_passages(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    hashes: int = HASHES,
    min_matches: int = AGREEING_HASHES,
) -> DataFrame:
    """Find spans that repeat a passage in a document with a smaller id, or entirely before them in the same text.

    Returns ``doc_id``, ``version`` and disjoint UTF-8 byte ranges ``[start, stop)``, each including its trailing
    whitespace. Word comparison ignores whitespace and ASCII case. No sequence of ``rule.min_words`` words is
    retained in two documents. Near duplicates are found with the min-hash match probability, regardless of how
    many documents before their source share the same min-hashes.
    """
    if not 0 < 2 * min_matches <= hashes + 1 <= FUNCTION_MASK + 1:
        raise ValueError(
            f"Between one and half of at most {FUNCTION_MASK} hash functions may be required to agree."
        )
    self_repeats = _find_self_repeat_spans(docs, rule)
    windows = _link_windows(
        docs, rule, hashes, self_repeats.agg(F.sum("words")).first()[0] or 0
    )
    overlaps = _find_window_overlaps(windows, hashes)
    signatures = _find_shared_signatures(overlaps)
    hot_keys = HotKeys(overlaps, ["signature"])
    links = windows.drop("doubts").unionByName(
        _link_overlaps(overlaps, signatures, hot_keys), allowMissingColumns=True
    )
    candidates = materialize(_interval_join(links, rule, min_matches), "candidates")

    # Only signatures with three or more occurrences can have a second source. Verify their documents first.
    multi_source_signatures = signatures.filter("holders > 2")
    occurrences = join_lookup(
        overlaps.drop("apart"),
        multi_source_signatures,
        ["signature"],
        "inner",
        keys_from=hot_keys,
    )
    occurrences = materialize(
        occurrences.select(
            "signature", "place.*", F.col("source.doc_id").alias("source_id")
        ),
        "holders",
    )
    multi_source_ids = materialize(occurrences.select("doc_id").distinct(), "contested")
    ambiguous_ranges = windows.select("doc_id", F.inline("doubts"))
    multi_source_inputs, other_inputs = (
        [
            df.join(multi_source_ids, "doc_id", how)
            for df in (candidates, ambiguous_ranges)
        ]
        for how in ("semi", "anti")
    )
    spans = _find_repeated_spans(docs, *other_inputs, rule)
    if not multi_source_ids.isEmpty():
        texts = select_texts_with_id(docs)
        versions = self_repeats.select("doc_id", "version").distinct()
        initial_spans = materialize(
            _merge_spans(_find_repeated_spans(texts, *multi_source_inputs, rule)),
            "first-spans",
        )
        spans = spans.union(
            _add_spans_from_other_sources(
                texts, versions, occurrences, hot_keys, initial_spans, rule
            )
        )
    return _merge_spans(
        spans.union(self_repeats.select("doc_id", "version", F.inline("spans")))
    ).drop("low", "high")


def _find_self_repeat_spans(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each text's ``version``, its word count (``words``) and the ``spans`` where it repeats itself."""
    texts = select_texts_with_id(docs).withColumn("version", text_version())
    return materialize(
        texts.mapInArrow(partial(_find_self_repeats_in_batches, rule), TEXT_SCHEMA),
        "own-repeats",
    )


def _add_spans_from_other_sources(
    texts: DataFrame,
    versions: DataFrame,
    occurrences: DataFrame,
    hot_keys: HotKeys,
    spans: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Extend ``spans`` with matches from sources other than the earliest, iterating until no candidates remain."""
    cuts = spans.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("low", "high")).alias("cuts")
    )
    cuts = versions.join(cuts, ["doc_id", "version"], "left")
    is_removed = F.exists(
        "cuts",
        lambda cut: (cut.low <= F.col("first"))
        & (F.col("last") + rule.min_words <= cut.high),
    )
    unresolved = (
        occurrences.filter("source_id < doc_id")
        .join(cuts, "doc_id")
        .filter(~is_removed.eqNullSafe(True))
    )
    unresolved = materialize(unresolved.select("signature", "doc_id"), "standing")
    unresolved_signatures = materialize(
        unresolved.select("signature").distinct(), "unsettled"
    )
    occurrences = join_lookup(
        occurrences,
        unresolved_signatures,
        ["signature"],
        "left_semi",
        keys_from=hot_keys,
    )
    contexts = build_contexts(texts, occurrences, rule)
    query_docs = build_query_docs(contexts, unresolved, spans, rule)
    if query_docs.isEmpty():
        return spans
    query_docs, sources = narrow_by_probes(
        query_docs, deduplicate_sources(contexts, query_docs), contexts, spans, rule
    )
    texts = contexts.select("doc_id", "text")
    tiles = partition_sources(sources, texts)
    texts = materialize(
        filter_by_doc_ids(texts, query_docs).distinct(), "seeking-texts"
    )
    tile_start = 0
    tile_stop = 1
    num_tiles = sources.agg(F.max("tile") + 1).first()[0] or 0
    while not query_docs.isEmpty():
        links = links_to_tiles(
            query_docs, tiles, tile_start, tile_stop, texts, spans, rule
        )
        spans = spans.union(materialize(_merge_spans(links), "further-spans"))
        if tile_stop >= num_tiles:
            break
        query_docs = filter_unresolved(query_docs, spans, rule)
        tile_start = tile_stop
        tile_stop = min(tile_stop * TILE_GROWTH, tile_stop + PASS_TILES)
    return spans


def _find_repeated_spans(
    docs: DataFrame,
    candidates: DataFrame,
    ambiguous_ranges: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Return verified candidate passages, plus ambiguous subsequences whose digest occurs in an earlier document."""
    candidate_docs = join_texts(
        docs,
        _with_excerpts(docs, candidates).unionByName(
            ambiguous_ranges, allowMissingColumns=True
        ),
    )
    spans = _verify_candidates(candidate_docs, rule)

    earliest_id = F.min("doc_id").over(Window.partitionBy("key", "rest", "follower"))
    flagged_spans = spans.withColumn(
        "repeated", F.col("follower").isNotNull() | (earliest_id < F.col("doc_id"))
    )
    return flagged_spans.filter("repeated").select(*SPAN)


def _with_excerpts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    return join_lookup(
        candidates, _extract_excerpts(docs, candidates), SOURCE, "inner"
    ).drop(*SOURCE)


def _verify_candidates(candidate_docs: DataFrame, rule: PassageRule) -> DataFrame:
    candidate_docs = candidate_docs.withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "version": text_version()}
    )
    return candidate_docs.mapInArrow(partial(_verify_batches, rule), SPAN_SCHEMA)


def _link_windows(
    docs: DataFrame, rule: PassageRule, hashes: int, total_words: int = 0
) -> DataFrame:
    """Return each document's shared ``windows``, linked to their earliest match, and its ambiguous ranges (``doubts``).

    Most windows get their source in a single shuffle of all windows, whose bucket count scales with
    ``total_words``. Followers (see :func:`_flag_local_duplicates`) get theirs from a subsequent lookup join.
    A min-hash is flagged ``common`` unless it is known to occur in exactly two windows.
    """
    buckets = choose_bucket_count(
        docs.sparkSession, 2 * hashes * total_words / (rule.min_shingles + 1)
    )
    bundles = select_texts_with_id(docs).mapInArrow(
        partial(_bundle_windows, rule, hashes, buckets), BUNDLE_SCHEMA
    )
    matches = materialize(
        bundles.groupBy("bucket").applyInArrow(meetings, WINDOW_MATCH_SCHEMA),
        "shared-windows",
    )
    source_columns = ["source_id", "source_extent"]
    direct_matches = matches.filter("NOT follower")
    followers = matches.filter("follower").drop(*source_columns)
    sources = (
        direct_matches.filter("followed").select("key", *source_columns).distinct()
    )
    links = direct_matches.unionByName(
        join_lookup(followers, sources, ["key"], "inner")
    ).drop("followed", "follower")
    return materialize(
        _partition_and_sort_by_id(links).mapInArrow(
            partial(by_document, hashes), DOCUMENT_SCHEMA
        ),
        "linked-windows",
    )


def _partition_and_sort_by_id(df: DataFrame) -> DataFrame:
    return df.repartition("doc_id").sortWithinPartitions("doc_id")


def _find_window_overlaps(windows: DataFrame, hashes: int) -> DataFrame:
    """Return each two-window overlap's position (``place``), ``signature`` and whether its sources differ (``apart``).

    A source depends only on the min-hash, so ``apart`` is the same for all overlaps with a given signature.
    Overlaps are skipped as redundant if their windows agree on the source and there is no third occurrence.
    """
    overlaps = materialize(
        windows.drop("doubts").mapInArrow(partial(overlaps_in, hashes), OVERLAP_SCHEMA),
        "overlaps",
    )
    return overlaps.select(
        "signature", F.struct("doc_id", "first", "last").alias("place"), "apart"
    )


def _find_shared_signatures(overlaps: DataFrame) -> DataFrame:
    """Return signatures shared across documents, with their occurrence count (``holders``) and earliest ``source``.

    Finding the minimum position requires a sort, and only ``apart`` signatures need it. The rest get just its doc id.
    """

    def aggregate_by_signature(df: DataFrame, source: Column) -> DataFrame:
        latest_id = F.max("place.doc_id").alias("latest")
        occurrence_count = F.count("*").alias("holders")
        return df.groupBy("signature", "apart").agg(
            source.alias("source"), latest_id, occurrence_count
        )

    same_source = aggregate_by_signature(
        overlaps.filter("NOT apart"), F.struct(F.min("place.doc_id").alias("doc_id"))
    )
    signatures = aggregate_by_signature(
        overlaps.filter("apart"), F.min("place")
    ).unionByName(same_source, allowMissingColumns=True)
    return materialize(
        signatures.filter("source.doc_id != latest").drop("latest"), "shared-overlaps"
    )


def _link_overlaps(
    overlaps: DataFrame, signatures: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Join each overlap whose windows have different sources to the earliest overlap with the same min-hashes."""
    sources = signatures.filter("apart").select("signature", "source")
    links = join_lookup(
        overlaps.filter("apart"), sources, ["signature"], "inner", keys_from=hot_keys
    )
    links = links.select("place.*", "source.*", F.lit(True))
    return links.toDF(
        "doc_id", "first", "last", "source_id", "source_first", "source_last", "paired"
    )


def _interval_join(links: DataFrame, rule: PassageRule, min_matches: int) -> DataFrame:
    """Return document and source word ranges around subsequences where at least ``min_matches`` hash functions agree.

    Nearby links with similar offsets to the source form a region. Windows from one hash function never overlap,
    so the number of windows covering a start position equals the number of functions that agree on it.
    A ``paired`` link represents two functions and is sufficient to make its region a candidate.
    Each input row is either a single link or an array of linked ``windows``.
    """
    return _partition_and_sort_by_id(links).mapInArrow(
        partial(agreed_stretches, rule, min_matches), REGION_SCHEMA
    )


def _extract_excerpts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the words of each distinct source range. A source is split once, however many documents repeat it."""
    ranges = candidates.select(*SOURCE).distinct().toDF("doc_id", "start", "stop")
    excerpts = let(
        F.regexp_extract_all("text", F.lit(WORD), 0),
        lambda words: F.transform(
            "wanted",
            lambda span: span.withField(
                "excerpt",
                F.array_join(
                    F.slice(words, span.start + 1, span.stop - span.start), " "
                ),
            ),
        ),
    )
    source_excerpts = (
        join_texts(docs, ranges)
        .select(F.col("doc_id").cast("long"), F.inline(excerpts))
        .toDF(*SOURCE, "excerpt")
    )
    return source_excerpts.groupBy(*SOURCE).agg(
        F.min("excerpt").cast("binary").alias("excerpt")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc_id", "version").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(*SPAN)
        .withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy("doc_id", "version", "span")
        .agg(F.min("start"), F.max("stop"), F.min("low"), F.max("high"))
        .drop("span")
        .toDF(*SPAN)
    )


def _bundle_windows(
    rule: PassageRule, hashes: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for windows in coalesce_record_arrays(_iter_windows(rule, hashes, batches)):
        yield bundle_by_bucket(
            windows,
            assign_buckets(
                windows["key"] + windows["follower"] * windows["doc_id"], buckets
            ),
        )


def _iter_windows(
    rule: PassageRule, hashes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for docs in _split_batches(batches):
        shingles = shingle_hashes_of(
            docs["text"].cast(pa.large_binary()).to_pylist(), rule.shingle_words
        )
        offsets, shingles = lengths_to_offsets(
            np.array([len(doc_shingles) for doc_shingles in shingles])
        ), np.concatenate(shingles)
        windows_by_hash = [
            build_compact_windows(
                permute_hashes(shingles, hash_index), offsets, rule.min_shingles
            )
            for hash_index in range(hashes)
        ]
        doc_indices, min_hashes, first, last = map(
            np.concatenate, zip(*windows_by_hash)
        )
        hash_indices = np.repeat(
            np.arange(hashes), [len(windows[0]) for windows in windows_by_hash]
        )
        keys = min_hashes.view(np.int64) & ~FUNCTION_MASK | hash_indices
        ids = docs["doc_id"].to_numpy()[doc_indices]
        yield build_records(
            WINDOW_DTYPE,
            keys,
            ids,
            first << EXTENT_BITS | last - first,
            *_flag_local_duplicates(keys, ids),
        )


def _find_self_repeats_in_batches(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in _split_batches(batches):
        texts = docs["text"].cast(pa.large_binary()).to_pylist()
        word_counts, candidate_rows = screen_for_repeats(rule, texts)
        span_arrays = [np.empty((0, 4), np.int64)]
        span_counts = np.zeros(len(texts), np.int64)
        for row, shingles in zip(
            candidate_rows,
            shingle_hashes_of(
                [texts[row] for row in candidate_rows], rule.shingle_words
            ),
        ):
            if len(ranges := find_self_repeats(rule, texts[row], shingles)):
                span_arrays.append(np.hstack([word_starts(texts[row])[ranges], ranges]))
                span_counts[row] = len(ranges)
        spans = pa.StructArray.from_arrays(
            list(np.concatenate(span_arrays).T.astype(np.int32)), SPAN[2:]
        )
        spans = pa.ListArray.from_arrays(
            lengths_to_offsets(span_counts).astype(np.int32), spans
        )
        yield pa.record_batch(
            [docs["doc_id"], docs["version"], word_counts, spans],
            ["doc_id", "version", "words", "spans"],
        )


def _verify_batches(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield confirmed duplicate spans, which have a non-null ``follower``, and digests of ambiguous subsequences."""
    for docs in _split_batches(batches):
        texts = docs["text"].cast(pa.large_binary()).fill_null(b"")
        requested_ranges = docs["wanted"].flatten()
        starts = requested_ranges.field("start").to_numpy()
        stops = requested_ranges.field("stop").to_numpy()
        excerpts, results = requested_ranges.field("excerpt"), []
        ambiguous_counts = (stops - starts) * excerpts.is_null().to_numpy(
            zero_copy_only=False
        )
        ambiguous_starts = expand_ranges(starts, ambiguous_counts)
        offsets = lengths_to_offsets(ambiguous_counts)
        ranges = np.column_stack([starts, stops]).tolist()
        for row, (low, high) in enumerate(
            pairwise(
                lengths_to_offsets(docs["wanted"].value_lengths().to_numpy()).tolist()
            )
        ):
            candidates = {
                (*ranges[i], excerpts[i].as_py())
                for i in range(low, high)
                if not ambiguous_counts[i]
            }
            spans, digests = _verify_text(
                rule,
                texts[row].as_py(),
                candidates,
                ambiguous_starts[offsets[low] : offsets[high]],
            )
            results.append((np.full(len(spans), row), spans, digests))
        rows, spans, digests = map(np.concatenate, zip(*results))
        ids = docs["doc_id"].to_numpy()[rows]
        follower = pa.array(
            ids,
            mask=digests.any(axis=1) & ~_flag_local_duplicates(digests[:, 0], ids)[1],
        )
        columns = [
            ids,
            docs["version"].take(rows),
            *spans.T.astype(np.int32),
            *digests.T,
            follower,
        ]
        yield pa.record_batch(columns, [*SPAN, "key", "rest", "follower"])


def _verify_text(
    rule: PassageRule,
    text: bytes,
    candidates: set[tuple[int, int, bytes]],
    ambiguous_starts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return spans and their 128-bit digests: verified passages (zero digest) first, then ambiguous subsequences."""
    word_offsets = word_starts(text)
    min_words = rule.min_words
    word_count = len(word_offsets) - 1

    def slice_words(start: int, stop: int) -> list[bytes]:
        return split_words(
            text[
                word_offsets[min(start, word_count)] : word_offsets[
                    min(stop, word_count)
                ]
            ]
        )

    is_ambiguous = np.zeros(max(0, word_count - min_words + 1), bool)
    passages = []
    is_ambiguous[ambiguous_starts[ambiguous_starts < len(is_ambiguous)]] = True
    is_retained = np.ones(word_count, bool)
    # Verify the longest candidates first, so that shorter ones can often be skipped.
    for start, stop, excerpt in sorted(
        candidates, key=lambda candidate: (candidate[0] - candidate[1], candidate)
    ):
        if not (
            is_retained[start:stop].any()
            or is_ambiguous[start : stop - min_words + 1].any()
        ):
            continue
        for low, high in rule.passages(slice_words(start, stop), split_words(excerpt)):
            passages.append((start + low, start + high))
            is_retained[start + low : start + high] = is_ambiguous[
                start + low : start + high - min_words + 1
            ] = False
    digests = bytearray(16 * len(passages))
    for run_start, run_stop in (
        match.span() for match in MARKED_RUN_PATTERN.finditer(is_ambiguous.tobytes())
    ):
        digests += b"".join(
            map(
                xxhash.xxh3_128_digest,
                iter_shingles(
                    slice_words(run_start, run_stop + min_words - 1), min_words
                ),
            )
        )
    ranges = [
        np.array(passages, np.int64).reshape(-1, 2),
        np.flatnonzero(is_ambiguous)[:, None] + [0, min_words],
    ]
    ranges = np.concatenate(ranges)
    return np.hstack([word_offsets[ranges], ranges]), np.frombuffer(
        digests, np.int64
    ).reshape(-1, 2)


def _flag_local_duplicates(
    keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: rows sharing a key with another document in the batch, and with an earlier one.

    The latter are followers. They need not be co-located with the other rows for their key and are shuffled by
    their own document. This limits skew: even a hot key's task receives it from only one document per batch.
    """
    order = np.lexsort((ids, keys))
    bounds = run_bounds(keys[order])
    earliest_ids = np.empty_like(ids)
    latest_ids = np.empty_like(ids)
    earliest_ids[order] = np.repeat(ids[order[bounds[:-1]]], np.diff(bounds))
    latest_ids[order] = np.repeat(ids[order[bounds[1:] - 1]], np.diff(bounds))
    return earliest_ids != latest_ids, earliest_ids != ids


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[batch_slice]
        for batch in batches
        for batch_slice in text_batch_slices(batch["text"], PORTION_BYTES)
    )
