import random

import pytest
import regex

from scorecast.llm import queries
from scorecast.llm.license_scan import (
    BAND_ROWS,
    WORD_PATTERN,
    ShingledTemplate,
    find_licenses,
    plan_windows,
)
from scorecast.llm.license_templates import PUBLIC_LICENSES, LicenseTemplate
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    unique_words,
    unique_text,
    sample_texts,
    with_clashing_columns,
)


def brute_force(texts: dict, templates) -> list[tuple]:
    """Return the best full-text shingle containment per document and license, where it is at least 0.8."""
    best_scores = {}
    normalised = {
        doc_id: f" {' '.join(regex.findall(WORD_PATTERN, text.lower()))} "
        for doc_id, text in texts.items()
    }
    for name, template_text in templates:
        words = regex.findall(WORD_PATTERN, template_text.lower())
        shingles = {
            f" {' '.join(words[start : start + 5])} "
            for start in range(max(1, len(words) - 4))
        }
        for doc_id, text in normalised.items():
            containment = sum(shingle in text for shingle in shingles) / len(shingles)
            best_scores[doc_id, name] = max(
                containment, best_scores.get((doc_id, name), 0)
            )
    return [
        (*key, containment)
        for key, containment in best_scores.items()
        if containment >= 0.8
    ]


def test_query_matches_brute_force_without_python_udfs(spark, data_root, uses_python):
    texts = sample_texts(data_root, "sf0.01")
    result_df = queries.stated_licenses(spark, f"{data_root}/sf0.01")
    expected = brute_force(texts, PUBLIC_LICENSES)
    assert len({name for _, name, _ in expected}) >= 5 and not uses_python(result_df)
    unlicensed = [
        (doc_id, None, None)
        for doc_id in texts.keys() - {doc_id for doc_id, _, _ in expected}
    ]
    assert_same_rows(result_df.drop("first_word"), expected + unlicensed)


def test_detects_each_public_license_at_any_offset_without_false_positives(spark):
    texts = {
        i: f"{unique_text(i, i)} {template.text.upper()}\n{unique_text(9, -i)}"
        for i, template in enumerate(PUBLIC_LICENSES)
    }
    expected = [
        (i, template.license, 1.0, i) for i, template in enumerate(PUBLIC_LICENSES)
    ]
    assert_same_rows(find_licenses(documents(spark, texts)), expected)


def test_edited_and_adjacent_notices_match_with_exact_containment(spark):
    rng = random.Random(7)
    templates = [
        LicenseTemplate(f"made-up-{size}", unique_text(size, size))
        for size in (2, 6, 9, 30, 37, 45, 68, 70, 200)
    ]
    texts = {}
    for doc_id in range(60):
        words = " ".join(template.text for template in rng.sample(templates, 3)).split()
        for position in rng.sample(range(len(words)), rng.randint(0, 6)):
            words[position] = "changed"
        texts[doc_id] = " ".join([*unique_words(doc_id, "lead"), *words])
    expected = brute_force(texts, templates)
    assert (
        any(containment < 0.85 for _, _, containment in expected)
        and len(expected) < 170
    )
    assert_same_rows(
        find_licenses(documents(spark, texts), templates).drop("first_word"), expected
    )


@pytest.mark.parametrize("size", [1, 2, 3, 5, 9, 33, 64, 1000])
def test_lsh_bands_meet_false_negative_bound(size):
    span = 1 << (size - 1).bit_length()
    plan = plan_windows(
        [ShingledTemplate("made-up", frozenset((str(i),) for i in range(size)), span)],
        0.8,
        0.001,
    )[span]
    assert (1 - plan.similarity**BAND_ROWS) ** plan.bands <= 0.001 and plan.bands <= 80
    assert plan.step * plan.steps >= span + plan.step - 1


def test_handles_edge_cases(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, "All rights reserved")] * 2,
        (None, "All rights reserved"),
    ]
    rows += [
        (
            21,
            unique_text(200_000, "long")
            + " all RIGHTS\nreserved. All rights reserved.",
        )
    ]
    rows += [(22, "all rights were reserved")]
    result_df = find_licenses(with_clashing_columns(documents(spark, rows), "license"))
    assert_same_rows(
        result_df,
        [
            (20, "All-Rights-Reserved", 1.0, 0),
            (21, "All-Rights-Reserved", 1.0, 200_000),
        ],
    )
    assert find_licenses(documents(spark, [])).collect() == []
    assert (
        find_licenses(documents(spark, {1: "All rights reserved"}), []).collect() == []
    )
