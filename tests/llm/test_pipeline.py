import re

import pytest

import corpus_pipeline
from scorecast.frames import create_local_dataframe
from scorecast.sources.tables import materialize
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpora import (
    extra_columns_preserved,
    unique_text,
    with_clashing_columns,
)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = f"{unique_text(5, 'f')}\n{unique_text(5, 'g')}"
    passage = unique_text(70, "passage")
    article = unique_text(40_000, "article")
    clean_texts = {
        1: f"{unique_text(30, 1)}\n{footer}",
        3: article,
        5: f"{unique_text(20, 5)} {passage}",
        8: unique_text(12, 8),
    }
    texts = clean_texts | {
        2: f"{unique_text(30, 2)}\n{footer}",
        4: article + " more",
        6: f"{passage} {unique_text(20, 6)}",
        7: passage,
    }
    texts |= {
        9: footer,
        10: None,
        11: "",
        12: "12 34 !!",
        None: unique_text(9, "no id"),
    }
    rows = [
        (doc_id, text, None if doc_id == 5 else "xx", None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs_df = create_local_dataframe(spark, [*rows, rows[3]], COLUMNS)
    docs_df = with_clashing_columns(docs_df, "score", "removed_lines", "removed_bytes")
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(
            stage(spark, docs_df, str(tmp_path)), str(tmp_path / name)
        )
        assert docs_df.dtypes == input_dtypes and extra_columns_preserved(docs_df)
        doc_ids_by_stage[name] = {
            doc_id for (doc_id,) in collect_rows(docs_df, "doc_id")
        }
    assert doc_ids_by_stage == {
        "language_id": {None, *range(1, 10)},
        "line_dedup": set(range(1, 9)),
        "simhash_near_dedup": {1, 2, 3, 5, 6, 7, 8},
        "substring_dedup": {1, 2, 3, 5, 6, 8},
    }
    expected = clean_texts | {2: unique_text(30, 2), 6: unique_text(20, 6)}
    actual = sorted(collect_rows(docs_df, "doc_id", "text", "n_chars", "removed_lines"))
    assert actual == [
        (doc_id, text, len(text), "extra") for doc_id, text in sorted(expected.items())
    ]
    pieces = collect_rows(
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)), "doc_id", "piece"
    )
    assert sorted(doc_id for doc_id, piece in pieces if piece == 0) == sorted(expected)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "stage", [corpus_pipeline.deduplicate_lines, corpus_pipeline.deduplicate_passages]
)
def test_dedup_stage_shuffles_documents_once(spark, data_root, stage):
    data_dir = data_root / "sf0.001"
    result_df = stage(
        spark, spark.read.parquet(str(data_dir / "documents.parquet")), str(data_dir)
    )
    assert 0 < len(result_df.collect()) < 200
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[doc_id#\d+L,text#", final_plan)) == 1


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "a few words", "xx", "web", 11), (2, "A few  words", "xx", "web", 12)]],
)
def test_pipeline_end_to_end(spark, tmp_path, rows):
    create_local_dataframe(spark, rows, COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        collect_rows(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "length", "offset"
        )
        == [(1, 4, 0)][: len(rows)]
    )
