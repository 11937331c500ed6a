import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorecast.llm import queries
from scorecast.llm.arrays import distances_to_previous, lengths_to_offsets
from scorecast.llm.compact_windows import build_compact_windows, permute_hashes
from scorecast.llm.other_sources import links_to_tiles
from scorecast.llm.own_repeats import find_self_repeats
from scorecast.llm.passage_match import PassageRule
from scorecast.llm.shingles import shingle_hashes
from scorecast.llm.substring_dedup import HASHES, remove_repeated_passages
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    extra_columns_preserved,
    unique_words,
    unique_text,
    sample_texts,
    with_clashing_columns,
)


def sequences(text: str, length: int) -> list[int]:
    words = text.encode().lower().split()
    return [
        hash(tuple(words[start : start + length]))
        for start in range(len(words) - length + 1)
    ]


def min_hash_pairs(text: str) -> set[tuple]:
    permutations = [
        permute_hashes(shingle_hashes(text.encode(), 5), i) for i in range(HASHES)
    ]
    signatures = [
        [hashes[start : start + 46].min() for hashes in permutations]
        for start in range(len(permutations[0]) - 45)
    ]
    return {pair for signature in signatures for pair in combinations(signature, 2)}


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_each_subsequence_maps_to_one_window_with_its_min_hash(texts, length):
    hashes = np.array([token << 60 for text in texts for token in text], np.uint64)
    windows = zip(
        *build_compact_windows(
            hashes, lengths_to_offsets(np.array([len(text) for text in texts])), length
        )
    )
    actual = [
        (i, pos, int(min_hash) >> 60)
        for i, min_hash, first, last in windows
        for pos in range(first, last + 1)
    ]
    starts = [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text) - length + 1)
    ]
    assert sorted(actual) == [
        (i, pos, min(texts[i][pos : pos + length])) for i, pos in starts
    ]


@pytest.mark.parametrize(
    ("length", "edits", "expected"),
    [
        (49, {}, []),
        (50, {}, [(0, 50)]),
        (50, {25: 1}, [(0, 50)]),
        (50, {15: 1, 35: 1}, []),
        (120, {40: 0, 80: 3}, [(0, 121)]),
        (150, {pos: 1 for pos in range(10, 150, 10)}, []),
        (601, {300: 60}, [(0, 300), (360, 660)]),
    ],
)
def test_passages_must_meet_length_and_similarity_thresholds(length, edits, expected):
    """``edits`` maps a word position to the number of new words that replace that word."""
    source = unique_words(length, "source")
    edited = [
        token
        for pos, word in enumerate(source)
        for token in (unique_words(edits[pos], pos) if pos in edits else [word])
    ]
    words, source = (
        [word.encode() for word in tokens]
        for tokens in ([*edited, "tail"], ["head", *source, "end"])
    )
    assert list(PassageRule().passages(words, source)) == expected


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40)] * 2)
def test_finds_all_exact_matches_in_repetitive_text(words, source):
    passages = list(PassageRule(min_words=5, shingle_words=2).passages(words, source))
    match_starts = [
        pos
        for pos in range(len(words) - 4)
        if b"".join(words[pos : pos + 5]) in b"".join(source)
    ]
    assert {pos + offset for pos in match_starts for offset in range(5)} <= {
        pos for span in passages for pos in range(*span)
    }


@pytest.mark.usefixtures("no_broadcast")
def test_query_deduplicates_passages_and_removes_only_previously_seen_text(
    spark, data_root
):
    texts = sample_texts(data_root, "sf0.01")
    result_df = queries.texts_without_repeated_passages(spark, f"{data_root}/sf0.01")
    results = {row.doc_id: row for row in result_df.collect()}
    assert (
        results.keys() == texts.keys()
        and get_physical_plan(result_df).count("ReusedExchange") >= 2
    )
    assert (
        max(
            Counter(
                ngram
                for row in results.values()
                for ngram in set(sequences(row.text, 50))
            ).values()
        )
        == 1
    )
    seen_shingles = set()
    for doc_id, text in sorted(texts.items()):
        remaining = data = text.encode()
        for start, stop in reversed(results[doc_id].removed_spans):
            shingles = sequences(data[start:stop].decode(), 5)
            seen_shingles.update(sequences(data[:start].decode(), 5))
            assert (
                len(shingles) >= 46
                and np.mean([shingle in seen_shingles for shingle in shingles]) >= 0.8
            )
            remaining = remaining[:start] + remaining[stop:]
        assert results[doc_id][1:3] == (remaining.decode(), len(data) - len(remaining))
        seen_shingles.update(sequences(text, 5))
        first_seen = {}
        assert all(
            pos - first_seen.setdefault(ngram, pos) < 50
            for pos, ngram in enumerate(sequences(remaining.decode(), 50))
        )


def test_removes_injected_duplicates_and_preserves_other_text(spark):
    common = unique_text(51, "common")
    short = unique_text(49, "short")
    long = unique_text(150_000, "long")
    contexts = {
        doc_id: (
            unique_text(doc_id, f"a{doc_id}"),
            unique_text(30, f"b{doc_id}") + " " + short,
        )
        for doc_id in range(1, 80)
    }
    rows = [
        (i, f"{prefix} {common.replace('e', 'E', i)}\n{suffix}")
        for i, (prefix, suffix) in contexts.items()
    ]
    expected = [
        rows[0],
        *[
            (doc_id, " ".join(context))
            for doc_id, context in contexts.items()
            if doc_id > 1
        ],
    ]
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        *[(200, unique_text(80, "twice"))] * 2,
        (201, unique_text(90, "same id")),
        (300, long),
    ]
    rows = [*rows, (400, "la " * 5000)]
    expected = [*expected, (400, "la " * 50)]
    rows += [
        *unchanged,
        *[(201, f"é {common}")] * 2,
        (301, f"{long} end"),
        (401, "la " * 70),
        (None, common),
    ]
    expected += [*unchanged, *[(201, "é ")] * 2, (301, "end"), (401, "")]
    result_df = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows), "removed_bytes")
    )
    assert_same_rows(collect_rows(result_df, "doc_id", "text"), expected)
    assert extra_columns_preserved(result_df)


def test_finds_near_duplicates_and_earlier_fragments_do_not_mask_exact_duplicates(
    spark,
):
    passage = unique_words(60, "hidden")
    texts = {
        i: f"{unique_text(60, f'x{i}')} {' '.join(passage[i : i + 8])} {unique_text(60, f'y{i}')}"
        for i in range(53)
    }
    texts |= {doc_id: f"own{doc_id} {' '.join(passage)}" for doc_id in (60, 61)}
    expected = texts | {61: "own61 "}
    rng = random.Random(8)
    for doc_id in range(100, 200):
        words = unique_words(rng.randint(70, 95), doc_id)
        expected[doc_id] = texts[doc_id] = " ".join(
            [*unique_words(rng.randint(0, 99), f"s{doc_id}"), *words]
        )
        words[len(words) // 2] = rng.choice(["", "other", "two more"])
        texts[doc_id + 100] = (
            f"{unique_text(20, f't{doc_id}')} {' '.join(words)} end{doc_id}"
        )
    actual = dict(
        collect_rows(
            remove_repeated_passages(documents(spark, texts)), "doc_id", "text"
        )
    )
    assert {doc_id: actual[doc_id] for doc_id in expected} == expected
    assert (
        sum(
            actual[doc_id + 100] == f"{unique_text(20, f't{doc_id}')} end{doc_id}"
            for doc_id in range(100, 200)
        )
        >= 95
    )


def test_finds_near_duplicates_when_every_shingle_first_occurs_in_an_unrelated_document(
    spark,
):
    fragments, sources, copies = [], [], []
    for case in range(40):
        words = unique_words(70, case)
        for pos in range(66):
            fragments.append(
                " ".join(
                    [
                        unique_text(45, f"x{case} {pos}"),
                        *words[pos : pos + 5],
                        unique_text(45, f"y{case} {pos}"),
                    ]
                )
            )
        sources.append(" ".join(words))
        copies.append(" ".join([f"own{case}", *words[:35], "other", *words[36:]]))
    earlier_texts = [*fragments, *sources]
    result_df = remove_repeated_passages(
        documents(spark, enumerate([*earlier_texts, *copies]))
    )
    texts = [text for _, text in sorted(collect_rows(result_df, "doc_id", "text"))]
    assert texts[: len(earlier_texts)] == earlier_texts
    assert (
        sum(
            text == f"own{case} "
            for case, text in enumerate(texts[len(earlier_texts) :])
        )
        >= 38
    )


def test_earlier_partial_quotations_do_not_mask_near_duplicates(spark):
    quotations, sources, copies = [], [], []
    for case in range(40):
        words = unique_words(55, case)
        for i in range(100 if case % 4 == 0 else 1):
            quotations.append(
                " ".join(
                    [
                        unique_text(30, f"x{case} {i}"),
                        *words[:49],
                        unique_text(30, f"y{case} {i}"),
                    ]
                )
            )
        sources.append(" ".join(words))
        copies.append(" ".join([*words[:27], "other", *words[28:]]))
    earlier_texts = [*quotations, *sources]
    result_df = remove_repeated_passages(
        documents(spark, enumerate([*earlier_texts, *copies]))
    )
    texts = [text for _, text in sorted(collect_rows(result_df, "doc_id", "text"))]
    expected = [
        "" if min_hash_pairs(source) & min_hash_pairs(copy) else copy
        for source, copy in zip(sources, copies)
    ]
    assert texts.count("") == expected.count("") >= 38
    assert texts == [*earlier_texts, *expected]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(0, 11), max_size=40), st.sets(st.integers(0, 11)))
def test_prefilter_keeps_ranges_with_enough_distinct_seen_shingles(tokens, unseen):
    rule = PassageRule(min_words=5, shingle_words=2)
    seen_mask = np.array([token not in unseen for token in tokens], bool)
    candidate_mask = rule.possible_as_sets(
        seen_mask, distances_to_previous(np.array(tokens, np.int64))
    )
    for first, last in combinations(np.flatnonzero(seen_mask), 2):
        distinct = set(tokens[first : last + 1])
        if last + 1 - first >= rule.min_shingles and len(
            distinct - unseen
        ) >= rule.similarity * len(distinct):
            assert candidate_mask[first : last + 1].all()


def test_repetitive_texts_sharing_few_distinct_shingles_skip_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "scorecast.llm.substring_dedup.links_to_tiles",
        lambda *_: pytest.fail("Compared in pairs"),
    )
    # Synthetic spam: long runs of one word, separated by words unique to the document.
    texts = {
        doc_id: "".join(f"la{run} " * 40 + f"own{doc_id}x{run} " for run in range(30))
        for doc_id in range(100)
    }
    assert (
        dict(
            collect_rows(
                remove_repeated_passages(documents(spark, texts)), "doc_id", "text"
            )
        )
        == texts
    )


def test_documents_sharing_a_common_phrase_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    pairs = set()

    def record_pairs(*args):
        links_df = links_to_tiles(*args)
        pairs.update(links_df.select("doc_id", "source_id").distinct().collect())
        probes_df, tiles_df, low, high = args[:4]
        sources_df = tiles_df.selectExpr("doc_id AS source_id", "inline(held)").filter(
            f"tile >= {low} AND tile < {high}"
        )
        joined_df = (
            probes_df.selectExpr("doc_id", "inline(held)")
            .join(sources_df, "signature")
            .filter("source_id < doc_id")
        )
        pairs.update(joined_df.select("doc_id", "source_id").distinct().collect())
        return links_df

    monkeypatch.setattr("scorecast.llm.substring_dedup.links_to_tiles", record_pairs)
    header = unique_text(44, "header")
    bodies = [unique_words(80, case) for case in range(400)]
    originals = [" ".join(body) for body in bodies]
    reposts = [f"{header} {original}" for original in originals]
    excerpts = [
        " ".join([header, *body[:8], "other", *body[9:20]]) for body in bodies[-10:]
    ]
    result_df = remove_repeated_passages(
        documents(spark, enumerate([*originals, *originals, *reposts, *excerpts]))
    )
    texts = [text for _, text in sorted(collect_rows(result_df, "doc_id", "text"))]
    assert texts == [
        *originals,
        *[""] * len(originals),
        *[f"{header} "] * len(reposts),
        *[""] * len(excerpts),
    ]
    assert len(pairs) < 10 * len(reposts)


def test_template_variants_do_not_produce_a_row_per_pair(spark, monkeypatch):
    link_counts = []

    def count_links(*args):
        links_df = links_to_tiles(*args)
        link_counts.append(links_df.count())
        return links_df

    def make_variant(first_word: str, second_word: str) -> str:
        words = unique_words(60, "template")
        return " ".join(
            [*words[:20], first_word, *words[21:40], second_word, *words[41:]]
        )

    monkeypatch.setattr("scorecast.llm.substring_dedup.links_to_tiles", count_links)
    monkeypatch.setattr(
        "scorecast.llm.other_sources.BLOCK_BYTES", 20_000, raising=False
    )
    variants = [make_variant(f"a{i}", f"b{i}") for i in range(150)]
    copies = [make_variant(f"a{i}", f"c{i}") for i in range(130, 150)]
    result_df = remove_repeated_passages(
        documents(spark, enumerate([*variants, *copies]))
    )
    shared_pairs = [
        min_hash_pairs(source) & min_hash_pairs(copy)
        for source, copy in zip(variants[130:], copies)
    ]
    texts = [text for _, text in sorted(collect_rows(result_df, "doc_id", "text"))]
    assert texts == [
        *variants,
        *["" if shared else copy for shared, copy in zip(shared_pairs, copies)],
    ]
    assert 0 < sum(link_counts) < len(variants)


def test_repeated_word_run_is_not_reverified_at_every_position(monkeypatch):
    calls = []
    original_passages = PassageRule.passages
    monkeypatch.setattr(
        PassageRule,
        "passages",
        lambda *args: calls.append(1) or original_passages(*args),
    )
    # Synthetic spam: ten words, each repeated 130 times.
    ranges = find_self_repeats(
        PassageRule(), "".join(f"la{run} " * 130 for run in range(10)).encode()
    )
    assert ranges.tolist() == [[130 * run + 50, 130 * run + 130] for run in range(10)]
    assert len(calls) <= 300


def test_removes_passages_repeated_within_a_document(spark):
    exact = unique_text(50, "exact")
    short = unique_text(49, "short")
    words = unique_words(55, "near")
    source = " ".join(words)
    copy = " ".join([*words[:27], "other", *words[28:]])
    rows = [
        *[(1, f"é {exact} b {exact} c {exact}")] * 2,
        (2, f"{source} {copy} end"),
        (3, f"{short} x {short} y"),
    ]
    expected = [*[(1, f"é {exact} b c ")] * 2, (2, f"{source} end"), rows[-1]]
    assert_same_rows(
        collect_rows(
            remove_repeated_passages(documents(spark, rows)), "doc_id", "text"
        ),
        expected,
    )


@settings(max_examples=300, deadline=None)
@given(st.text("abc", max_size=60))
def test_self_repeats_cover_all_exact_repeats_and_exclude_leading_words(letters):
    ranges = find_self_repeats(
        PassageRule(min_words=5, shingle_words=2), " ".join(letters).encode()
    )
    removed = {pos for span in ranges for pos in range(*span)}
    repeat_starts = [
        pos
        for pos in range(len(letters) - 4)
        if letters[pos : pos + 5] in letters[:pos]
    ]
    assert {
        pos + offset for pos in repeat_starts for offset in range(5)
    } <= removed and not removed & set(range(5))


def test_removes_all_quotations_of_a_long_source(spark):
    rng = random.Random(10)
    book = unique_words(4000, "book")
    quotations = {
        i: book[rng.randrange(3000) :][: rng.randint(50, 1000)] for i in range(1, 300)
    }
    texts = {0: " ".join(book)} | {
        i: f"before{i} {' '.join(words)} after{i}" for i, words in quotations.items()
    }
    actual = dict(
        collect_rows(
            remove_repeated_passages(documents(spark, texts)), "doc_id", "text"
        )
    )
    assert actual == {0: texts[0]} | {i: f"before{i} after{i}" for i in quotations}


def test_no_duplicate_ngrams_remain_across_documents_of_shuffled_phrases(spark):
    rng = random.Random(9)
    phrases = [unique_text(6 + i % 17, i) for i in range(12)]
    texts = {doc_id: " ".join(rng.choices(phrases, k=15)) for doc_id in range(300)}
    seen_ngrams = set()
    for doc_id, spans in sorted(
        collect_rows(
            remove_repeated_passages(documents(spark, texts)), "doc_id", "removed_spans"
        )
    ):
        data = texts[doc_id].encode()
        bounds = [0, *[bound for span in spans for bound in span.values()], len(data)]
        retained_ngrams = {
            ngram
            for low, high in zip(bounds[::2], bounds[1::2])
            for ngram in sequences(data[low:high].decode(), 50)
        }
        assert not retained_ngrams & seen_ngrams
        seen_ngrams |= retained_ngrams


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
