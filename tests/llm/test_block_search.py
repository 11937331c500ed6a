"""Tests that block search matches exhaustive pairwise verification. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from scorecast.frames import create_local_dataframe
from scorecast.llm.block_search import (
    SourceBlock,
    _build_candidate_regions,
    search_block,
    visits_of,
)
from scorecast.llm.passage_match import CANDIDATE_WORDS, PassageRule
from scorecast.llm.shingles import shingle_hashes
from scorecast.llm.substring_dedup import _interval_join
from tests.llm.corpora import unique_words


def make_source_table(texts: list[list[bytes]], last: int = 0) -> pa.Table:
    signatures = [[{"signature": 1, "first": 0, "last": last}]] * len(texts)
    return pa.table(
        {
            "doc_id": range(len(texts)),
            "text": list(map(b" ".join, texts)),
            "held": signatures,
        }
    )


def covered_positions(ranges) -> set[int]:
    return {position for start, stop in ranges for position in range(start, stop)}


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 7), min_size=6, max_size=40), st.integers())
def test_hash_based_bounds_cover_all_passages(token_ids, seed):
    rule = PassageRule(6, 2, 0.6)
    rng = random.Random(seed)
    words = [b"%d" % token_id for token_id in token_ids]
    edits = [[word] * 7 + [b"", b"x", word + b" 1"] for word in words]
    sources = [b" ".join(map(rng.choice, edits)).split() for _ in range(4)]
    block = SourceBlock(rule, make_source_table(sources))
    hashes = shingle_hashes(b" ".join(words), 2)
    bounds = block.reach(
        hashes,
        np.tile([0, len(hashes)], (4, 1)),
        np.stack([block.offsets[:-1], block.offsets[1:]], 1),
    )
    for source_id, source in enumerate(sources):
        assert covered_positions(rule.passages(words, source)) <= covered_positions(
            bounds[bounds[:, 0] == source_id, 1:]
        )


def test_prunes_near_duplicate_pairs_without_missing_passages(monkeypatch):
    rule = PassageRule()
    rng = random.Random(4)
    template = [word.encode() for word in unique_words(150, "template")]
    edits = [[word] * 40 + [b"", b"the", b"of " + word] for word in template]
    texts = [b" ".join(map(rng.choice, edits)).split() for _ in range(80)]
    expected = [
        covered_positions(
            passage
            for source in texts[:doc_id]
            for passage in rule.passages(words, source)
        )
        for doc_id, words in enumerate(texts)
    ]
    calls = []
    original_passages = PassageRule.passages
    monkeypatch.setattr(
        PassageRule,
        "passages",
        lambda *args: calls.append(1) or original_passages(*args),
    )
    monkeypatch.setattr("scorecast.llm.block_search.PORTION_SHINGLES", 2000)
    sources = make_source_table(texts, 100)
    query_rows = [
        row | {"version": 0, "cuts": None, "wanted": [row["held"][0] | {"blocks": [7]}]}
        for row in sources.to_pylist()
    ]
    block_queries = pa.Table.from_batches(
        visits_of(rule, [pa.RecordBatch.from_pylist(query_rows)])
    )
    links = search_block(rule, block_queries, sources).to_pylist()
    actual = [
        covered_positions(
            (link["low"], link["high"]) for link in links if link["doc_id"] == i
        )
        for i in range(80)
    ]
    assert actual == expected and sum(map(bool, expected)) > 10
    assert len(calls) < 3 * len(texts)


def test_in_memory_candidate_regions_match_interval_join(spark):
    rng = np.random.default_rng(5)
    rule = PassageRule()
    first, source_first = rng.integers(0, 1200, (2, 400)) + rng.choice(
        [0, CANDIDATE_WORDS - 600], 400
    )
    links = np.stack(
        [first, first + 20, source_first, source_first + 9, rng.integers(0, 4, 400)]
    )
    schema = "first int, last int, source_first int, source_last int, source_id long, doc_id long, paired boolean"
    regions_df = _interval_join(
        create_local_dataframe(
            spark, [(*link, 9, True) for link in links.T.tolist()], schema
        ),
        rule,
        2,
    )
    expected = regions_df.select(
        "start", "stop", "source_start", "source_stop", "source_id"
    ).collect()
    assert sorted(_build_candidate_regions(rule, links).tolist()) == sorted(
        map(list, expected)
    )
