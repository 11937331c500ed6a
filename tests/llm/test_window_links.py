"""Check that batched window and shingle processing matches per-item processing. All texts are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorecast.llm import substring_dedup
from scorecast.llm.bundles import (
    HELD_RECORDS,
    choose_bucket_count,
    assign_buckets,
    bundle_by_bucket,
    coalesce_record_arrays,
    deserialize_records,
)
from scorecast.llm.own_repeats import screen_for_repeats
from scorecast.llm.passage_match import CANDIDATE_WORDS, PassageRule
from scorecast.llm.shingles import SHORT_TEXT_WORDS, iter_shingles, split_words
from scorecast.llm.substring_dedup import HASHES
from scorecast.llm.window_links import (
    EXTENT_BITS,
    LINKED_WINDOW_DTYPE,
    START_FIELDS,
    agreed_stretches,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, unique_text


def build_chains(links: list[dict], key_fn, max_gap: int) -> list[list[dict]]:
    chains = []
    for link in sorted(links, key=key_fn):
        if not chains or key_fn(link) - key_fn(chains[-1][-1]) > max_gap:
            chains.append([])
        chains[-1].append(link)
    return chains


def test_records_are_bucketed_by_key(monkeypatch):
    monkeypatch.setattr("scorecast.llm.bundles.HELD_RECORDS", 700)
    keys = np.arange(-3000, 3000) << 20
    keys_by_bucket = defaultdict(list)
    for batch in coalesce_record_arrays(np.array_split(keys, 20)):
        for bundle in bundle_by_bucket(batch, assign_buckets(batch, 16)).to_pylist():
            keys_by_bucket[bundle["bucket"]] += deserialize_records(
                pa.array([bundle["records"]]), np.int64
            )[0].tolist()
    assert keys_by_bucket == {
        bucket: keys[assign_buckets(keys, 16) == bucket].tolist()
        for bucket in range(16)
    }
    assert max(map(len, keys_by_bucket.values())) < 1.2 * len(keys) / 16


def test_bucket_count_scales_to_keep_bucket_size_bounded(spark):
    assert 10**10 / choose_bucket_count(spark, 10**10) <= HELD_RECORDS


def test_shared_windows_link_to_earliest_window_with_same_min_hash(spark):
    rule = PassageRule()
    rng = random.Random(2)
    phrases = [unique_text(20 + 3 * i, i) for i in range(25)]
    texts = {
        doc_id: " ".join([unique_text(30, f"own{doc_id}"), *rng.choices(phrases, k=4)])
        for doc_id in range(-20, 20)
    }
    batch = pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    windows_by_key = defaultdict(list)
    for key, doc_id, extent, *_ in np.concatenate(
        list(substring_dedup._iter_windows(rule, HASHES, [batch]))
    ).tolist():
        first, last_offset = divmod(extent, 1 << EXTENT_BITS)
        windows_by_key[key].append((doc_id, first, first + last_offset))
    expected = [
        (window, min(group))
        for group in windows_by_key.values()
        if min(group)[0] != max(group)[0]
        for window in group
    ]
    starts = [
        (window[0], pos, window != source)
        for window, source in expected
        for pos in range(window[1], window[2] + 1)
    ]
    shared_counts = Counter(start[:2] for start in starts)
    links, ambiguous_starts = [], set()
    for row in substring_dedup._link_windows(
        documents(spark, texts), rule, HASHES
    ).collect():
        for _, source_id, first, last, *source, _ in np.frombuffer(
            row.windows, LINKED_WINDOW_DTYPE
        ).tolist():
            links.append(((row.doc_id, first, last), (source_id, *source)))
        ambiguous_starts |= {
            (row.doc_id, pos) for span in row.doubts for pos in range(*span)
        }
    assert sorted(links) == sorted(expected)
    assert (
        ambiguous_starts
        == {
            (doc_id, pos)
            for doc_id, pos, is_repeat in starts
            if is_repeat and shared_counts[doc_id, pos] == HASHES
        }
        != set()
    )


@pytest.mark.parametrize("agreeing", [1, 2, 3])
def test_candidate_span_requires_a_paired_link_or_enough_overlapping_links(agreeing):
    rng, links = random.Random(agreeing), []
    for doc_id in sorted(rng.choices(range(3), k=900)):
        first, source_first = np.add(
            rng.choices(range(1500), k=2), rng.choice([0, CANDIDATE_WORDS - 700])
        ).tolist()
        starts = dict(
            zip(
                START_FIELDS,
                (first, first + rng.randrange(30), source_first, source_first + 9),
            )
        )
        paired = rng.random() < 0.03 or None
        links.append(
            {
                "doc_id": doc_id,
                "source_id": rng.randrange(-1, 2),
                "paired": paired,
                **starts,
            }
        )
    chains = [[link for link in links if link["doc_id"] != link["source_id"]]]
    for key_fn, max_gap in [
        (lambda link: 10 * link["doc_id"] + link["source_id"], 0),
        (lambda link: link["first"] - link["source_first"], 100),
        (lambda link: link["first"], 100),
    ]:
        chains = [
            chain for group in chains for chain in build_chains(group, key_fn, max_gap)
        ]
    expected = []
    for group in (
        list(chunk)
        for chain in chains
        for _, chunk in groupby(chain, lambda link: link["first"] // CANDIDATE_WORDS)
    ):
        coverage = Counter(
            pos for link in group for pos in range(link["first"], link["last"] + 1)
        )
        if max(coverage.values()) >= agreeing or any(link["paired"] for link in group):
            expected.append(
                (
                    group[0]["doc_id"],
                    max(0, min(coverage) - 50),
                    max(coverage) + 100,
                    group[0]["source_id"],
                )
            )
    batches = agreed_stretches(
        PassageRule(), agreeing, pa.Table.from_pylist(links).to_batches(200)
    )
    assert sorted(
        tuple(row.values())[:4] for batch in batches for row in batch.to_pylist()
    ) == sorted(expected)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("aAbé \n", max_size=60), min_size=1, max_size=5))
def test_prefilter_keeps_texts_with_enough_repeated_shingles(texts):
    rule, texts = PassageRule(min_words=4, shingle_words=2), [
        text.encode() for text in texts
    ]
    word_counts, candidate_indices = screen_for_repeats(rule, texts)
    assert word_counts.tolist() == [len(split_words(text)) for text in texts]
    for i, text in enumerate(texts):
        shingles = list(iter_shingles(split_words(text), 2))
        assert (
            i in candidate_indices
            or len(shingles) - len(set(shingles)) < rule.similarity * rule.min_shingles
        )


def test_counts_words_in_edge_case_and_very_long_texts():
    texts = [
        (text or "").encode()
        for text in [
            *EDGE_CASE_TEXTS,
            unique_text(150_000, "long"),
            unique_text(300, "plain"),
        ]
    ]
    word_counts, candidate_indices = screen_for_repeats(PassageRule(), texts)
    assert word_counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(texts) - 2 in candidate_indices and len(texts) - 1 not in candidate_indices
    )


@pytest.mark.parametrize("size", [SHORT_TEXT_WORDS, SHORT_TEXT_WORDS + 1, 60, 61])
def test_long_shingles_equal_space_joined_words(size):
    words = split_words(unique_text(60, "joined").encode())
    assert list(iter_shingles(words, size)) == [
        b" ".join(words[pos : pos + size]) for pos in range(61 - size)
    ]
