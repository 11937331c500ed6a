import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from scorecast.frames import create_local_dataframe
from scorecast.llm import queries, simhash
from scorecast.llm.arrays import rebatch_by_key
from scorecast.llm.bit_slices import find_hamming_pairs
from scorecast.llm.components import EDGE_SCHEMA, connected_components
from scorecast.llm.shingles import shingle_hashes
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    extra_columns_preserved,
    unique_words,
    unique_text,
    sample_texts,
    with_clashing_columns,
    write_table,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def smallest_reachable(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(texts: dict) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in smallest_reachable(fingerprints, edges).items()
    ]


def near_duplicate_chain(count: int) -> list[str]:
    """Return texts that each differ from the previous by one word, so the first and last match only transitively."""
    words, texts = unique_words(600, "drift"), []
    for i in range(count):
        words[i * 7 % 600] = f"edit{i}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_hamming_pairs_match_brute_force(radius):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(300)
    ]
    fingerprints = [rng.choice(centres) ^ flip_mask for flip_mask in flip_masks]
    ends = np.repeat([1, 64, 65, 270, 300], [1, 63, 1, 205, 30])
    actual = [
        pair
        for rows in find_hamming_pairs(np.array(fingerprints, np.uint64), ends, radius)
        for pair in zip(*rows)
    ]
    pairs = [(i, j) for i in range(300) for j in range(i + 1, ends[i])]
    assert sorted(actual) == [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_bucket_masks_tolerate_any_three_bit_flips():
    masks = simhash.bucket_masks(3)
    flip_masks = [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)]
    assert all(any(flip_mask & mask == 0 for mask in masks) for flip_mask in flip_masks)


def test_shingle_hashes_are_independent_of_block_size(monkeypatch):
    texts = [
        unique_text(count, count).encode() + b"\n" * 30
        for count in (0, 1, 2, 3, 4, 100)
    ]
    expected = [shingle_hashes(text, 3).tolist() for text in texts]
    monkeypatch.setattr("scorecast.llm.shingles.BLOCK_BYTES", 4)
    assert [shingle_hashes(text, 3).tolist() for text in texts] == expected


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    keys = sorted(random.Random(1).choices(range(12), [30, *[1] * 11], k=200))
    tables = list(rebatch_by_key(pa.table({"key": keys}).to_batches(7), "key", 10))
    assert (
        len(tables) > 2
        and [key for table in tables for key in table["key"].to_pylist()] == keys
    )
    assert sum(len(table["key"].unique()) for table in tables) == len(set(keys))


def test_query_matches_brute_force(spark, tmp_path, data_root):
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        unique_text(200_000, "long"),
        *near_duplicate_chain(60),
        *sample_texts(data_root).values(),
    ]
    doc_ids = random.Random(5).sample(range(-500, 500), len(texts))
    result_df = queries.near_copies(
        spark, write_table(tmp_path, "documents", doc_id=doc_ids, text=texts)
    )
    assert_same_rows(result_df, brute_force(dict(zip(doc_ids, texts))))


@pytest.mark.usefixtures("no_broadcast")
def test_tiling_a_skewed_bucket_preserves_clusters(spark):
    texts = dict(enumerate(near_duplicate_chain(150)))
    expected = [(doc_id, root) for doc_id, _, root in brute_force(texts)]
    assert 1 < len({root for _, root in expected}) < 30
    assert_same_rows(
        simhash.find_near_duplicates(documents(spark, texts), tile_rows=3).drop(
            "fingerprint"
        ),
        expected,
    )


def test_connected_components_merges_chains_and_stars_across_partitions(spark):
    path = random.Random(6).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(leaf, 500) for leaf in range(400, 600, 3)],
        (1000, 1001),
        (1000, 1001),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    result_df = connected_components(
        create_local_dataframe(
            session, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
        )
    )
    assert dict(collect_rows(result_df)) == smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a b c"),
        (3, "a b c"),
        (4, "A  b c"),
        (None, "no id"),
        (6, None),
        (5, ""),
        (7, "other words"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and extra_columns_preserved(
        deduplicated_df
    )
    assert sorted(collect_rows(deduplicated_df, "doc_id", "text")) == [
        (3, "a b c"),
        (5, ""),
        (7, "other words"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []
