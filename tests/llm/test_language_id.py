import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scorecast.frames import create_local_dataframe
from scorecast.llm import queries
from scorecast.llm.language_id import LANE_BYTES, LanguageModel, fit_language_model
from scorecast.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpora import (
    documents,
    extra_columns_preserved,
    with_clashing_columns,
    write_table,
)

ENGLISH = "The weather was fine, and they thought that the whole town would be walking through the park."
GERMAN = "Das Wetter war schön, und sie dachten, dass die ganze Stadt durch den Park spazieren würde."
LABELLED = "doc_id long, text string, lang string"


def brute_force_phrase_count(text: bytes, reference: bytes) -> int:
    count = offset = 0
    while offset < len(text):
        length = 1
        while (
            offset + length < len(text)
            and text[offset : offset + length + 1] in reference
        ):
            length += 1
        count, offset = count + 1, offset + length
    return count


@settings(max_examples=100, deadline=None)
@given(
    st.text("ab é", max_size=40),
    st.lists(st.text("abAc É.1", max_size=60), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_code_lengths_match_brute_force_parse(reference, texts, repeats):
    texts, reference = [text * repeats for text in texts], reference.encode()
    expected = []
    for text in texts:
        normalised = re.sub(r"[ .1]+", " ", f" {text.lower()} ").encode()
        chunks = [
            normalised[start : start + LANE_BYTES]
            for start in range(0, len(normalised), LANE_BYTES)
        ]
        expected.append(
            sum(brute_force_phrase_count(chunk, reference) for chunk in chunks)
            * math.log2(len(reference) + 256)
        )
    model = LanguageModel({"xx": SuffixAutomaton.of(reference)})
    assert model.code_lengths(pa.array(texts))[0] == pytest.approx(expected)


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs["doc_id"]
    }
    labels = dict(zip(docs["doc_id"], docs["lang"]))
    docs["lang"] = [
        "hidden" if held_out[doc_id] else lang for doc_id, lang in labels.items()
    ]
    predictions = collect_rows(
        queries.predicted_languages(spark, write_table(tmp_path, "documents", **docs))
    )
    assert {
        doc_id: is_held_out for doc_id, is_held_out, _, _ in predictions
    } == held_out and len(predictions) == len(labels)
    assert all(
        lang in labels.values() and 0 < score <= 1 for _, _, lang, score in predictions
    )
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, is_held_out, lang, _ in predictions
                if is_held_out
            ]
        )
        >= 0.98
    )


def test_handles_edge_cases_and_scores_full_text(spark):
    rows = [
        *[(1, ENGLISH, "en")] * 2,
        (None, GERMAN, "de"),
        (2, None, "fr"),
        (3, "42", "es"),
        (4, "a", None),
    ]
    model = fit_language_model(
        with_clashing_columns(create_local_dataframe(spark, rows, LABELLED))
    )
    assert list(model.automata) == ["en", "de"]
    german_with_english_prefix = ENGLISH * 20_000 + GERMAN * 40_000
    texts = [
        None,
        "",
        " 12 🙂 !",
        "they thought",
        "SIE DACHTEN",
        german_with_english_prefix,
        "語",
    ]
    docs_df = with_clashing_columns(
        documents(spark, [(None, text) for text in texts], 1), "score"
    )
    predictions_df = model.predict(docs_df)
    languages, scores = zip(*collect_rows(predictions_df, "lang_pred", "score"))
    assert languages[:6] == ("und", "und", "und", "en", "de", "de") and scores[:3] == (
        0,
        0,
        0,
    )
    assert scores[6] == pytest.approx(0.5, abs=0.05)
    assert extra_columns_preserved(
        predictions_df
    ) and "Exchange" not in get_physical_plan(predictions_df)
    filtered_df = model.keep_identified(docs_df, min_score=0.9)
    assert (
        filtered_df.columns == docs_df.columns
        and [text for (text,) in collect_rows(filtered_df, "text")] == texts[3:6]
    )


def test_limits_sample_size_and_breaks_ties_by_language_frequency(spark):
    rows = [(doc_id, ENGLISH, "zz" if doc_id % 3 else "aa") for doc_id in range(90)]
    model = fit_language_model(
        create_local_dataframe(spark, rows, LABELLED), sample_rows=8, model_bytes=20
    )
    assert all(
        0 < automaton.reference_length <= 10 for automaton in model.automata.values()
    )
    assert collect_rows(
        model.predict(documents(spark, {1: "the"})), "lang_pred", "score"
    ) == [("zz", 0.5)]


def test_predicts_undetermined_without_training_labels(spark):
    model = fit_language_model(create_local_dataframe(spark, [], LABELLED))
    assert collect_rows(
        model.predict(documents(spark, {1: ENGLISH})), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert model.predict(documents(spark, [])).collect() == []
