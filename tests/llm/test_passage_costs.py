"""Tests for batching and pruning in the duplicate passage search. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from scorecast.llm import substring_dedup
from scorecast.llm.own_repeats import find_self_repeats
from scorecast.llm.passage_match import PassageRule
from scorecast.llm.shingles import SEED, shingle_hashes, shingle_hashes_of
from scorecast.llm.substring_dedup import HASHES
from scorecast.llm.xxh64 import VECTORIZE_THRESHOLD, LONG_INPUT_BYTES, hash_ranges
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, unique_words, unique_text


def test_hash_ranges_matches_xxh64_for_all_lengths():
    data = random.Random(1).randbytes(2000)
    lengths = np.repeat(np.arange(LONG_INPUT_BYTES + 3), VECTORIZE_THRESHOLD)
    stops = len(data) - np.arange(len(lengths)) % 1000
    expected = [
        xxhash.xxh64_intdigest(data[stop - length : stop], SEED)
        for stop, length in zip(stops, lengths)
    ]
    assert (
        hash_ranges(
            np.frombuffer(data, np.uint8), stops - lengths, stops, SEED
        ).tolist()
        == expected
    )


def test_batched_hashes_match_per_text_hashes():
    edge_cases = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    for texts in (
        [],
        [b""],
        [
            *edge_cases,
            unique_text(20_000, 1).title().encode(),
            *edge_cases,
            unique_text(140_000, 2).encode(),
            *edge_cases,
        ],
    ):
        expected = [shingle_hashes(text, 5).tolist() for text in texts]
        assert [hashes.tolist() for hashes in shingle_hashes_of(texts, 5)] == expected


def test_window_shingles_are_hashed_in_batches(monkeypatch):
    calls = []
    original_digest = xxhash.xxh64_intdigest
    monkeypatch.setattr(
        xxhash,
        "xxh64_intdigest",
        lambda *args: calls.append(1) or original_digest(*args),
    )
    docs = pa.record_batch(
        {
            "doc_id": range(100),
            "text": [unique_text(500, doc_id) for doc_id in range(100)],
        }
    )
    assert list(substring_dedup._iter_windows(PassageRule(), HASHES, [docs]))
    assert len(calls) < 2000


def test_skips_candidates_contained_in_verified_passage(monkeypatch):
    calls = []
    original_passages = PassageRule.passages
    monkeypatch.setattr(
        PassageRule,
        "passages",
        lambda *args: calls.append(1) or original_passages(*args),
    )
    words = [word.encode() for word in unique_words(200, "copied")]
    candidates = {
        (start, stop, b" ".join(words[start:stop]))
        for start, stop in [(0, 80), (0, 200), (90, 170)]
    }
    spans, _ = substring_dedup._verify_text(
        PassageRule(), b" ".join(words), candidates, np.arange(151)
    )
    assert spans[:, 2:].tolist() == [[0, 200]] and len(calls) == 1


def test_keeps_overlaps_only_for_passages_in_at_least_three_documents(spark):
    in_two_docs = unique_text(100, "twice")
    in_three_docs = unique_text(100, "thrice")
    texts = F.array(
        *map(
            F.lit,
            [in_two_docs, in_three_docs, in_two_docs, in_three_docs, in_three_docs],
        )
    )
    docs_df = spark.range(5, numPartitions=5).select(
        F.col("id").alias("doc_id"), texts[F.col("id")].alias("text")
    )
    windows_df = substring_dedup._link_windows(docs_df, PassageRule(), HASHES)
    assert {
        row.place.doc_id
        for row in substring_dedup._find_window_overlaps(windows_df, HASHES).collect()
    } == {1, 3, 4}


def test_windows_are_shuffled_in_batches(spark, monkeypatch):
    docs_df = documents(
        spark, {doc_id: unique_text(2000, doc_id) for doc_id in range(40)}
    ).coalesce(2)
    outputs = []
    original_map = type(docs_df).mapInArrow
    monkeypatch.setattr(
        type(docs_df),
        "mapInArrow",
        lambda *args: outputs.append(original_map(*args)) or outputs[-1],
    )
    assert substring_dedup._link_windows(docs_df, PassageRule(), HASHES).isEmpty()
    assert 0 < sum(df.count() for df in outputs) < 1000


def test_self_repeat_search_hashes_only_candidate_texts(monkeypatch):
    hashed = []
    repeated_text = " ".join([unique_text(60, "twice")] * 2)
    monkeypatch.setattr(
        substring_dedup,
        "shingle_hashes_of",
        lambda texts, size: hashed.extend(texts) or shingle_hashes_of(texts, size),
    )
    texts = [*[unique_text(500, doc_id) for doc_id in range(99)], repeated_text]
    docs = pa.record_batch({"doc_id": range(100), "version": [0] * 100, "text": texts})
    assert list(substring_dedup._find_self_repeats_in_batches(PassageRule(), [docs]))
    assert hashed == [repeated_text.encode()]


def test_self_repeat_search_limits_attempts_and_verifies_words_only_for_matches(
    monkeypatch,
):
    attempts = []
    verified = []
    match_shingles = PassageRule.passages_by_shingles
    match_words = PassageRule.passages
    monkeypatch.setattr(
        PassageRule,
        "passages_by_shingles",
        lambda *args: attempts.append(1) or match_shingles(*args),
    )
    monkeypatch.setattr(
        PassageRule,
        "passages",
        lambda *args: verified.append([*match_words(*args)]) or verified[-1],
    )
    assert (
        len(
            find_self_repeats(
                PassageRule(), "".join(f"la{run} " * 130 for run in range(10)).encode()
            )
        )
        == 10
    )
    assert len(attempts) - len(verified) <= 300 and all(verified)
