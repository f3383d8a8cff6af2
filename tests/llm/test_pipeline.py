"""Tests for the five chained stages of the corpus pipeline. All documents are synthetic."""

import os
from random import Random

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_random_words,
    split_words,
)
from tests.support import rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)

BANNER = "Subscribe to our letter of 2024!"


def make_labeled_texts() -> tuple[dict, list]:
    """Return texts keyed by document id, and labels for the first 100 documents."""
    rng = Random(0)
    words = {i: make_random_words(rng, 120) for i in range(130)}
    texts = {i: " ".join(doc_words) for i, doc_words in words.items()}
    texts |= {i: "!! ".join(words[i]).upper() for i in range(0, 130, 5)}
    texts |= {i: f"{texts[i]} blockhead" for i in range(1, 130, 5)}
    texts |= {i: f"{BANNER}\n{texts[i]}" for i in (102, 103)}
    texts[200] = texts[2]
    texts[201] = f"{' '.join(words[3][:60])}\nnew {' '.join(words[3][60:])}"
    return texts, [(i, int(i % 5 != 0), int(i % 5 == 1)) for i in range(100)]


def write_input_folder(spark, folder, texts, labels) -> str:
    documents = [
        (doc_id, text, None, f"s{(doc_id or 0) % 2}", text and len(text) or 0)
        for doc_id, text in texts
    ]
    documents_df = make_corpus(
        spark, documents, "lang string, source string, n_chars long"
    )
    documents_df.write.parquet(f"{folder}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts, labels = make_labeled_texts()
    folder = write_input_folder(
        spark, tmp_path, [*texts.items(), *EDGE_CASE_ROWS], [*labels, (101, None, None)]
    )
    df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, df, folder).write.parquet(f"{folder}/{name}")
        df = spark.read.parquet(f"{folder}/{name}")
        assert name == "packing" or df.columns == corpus_pipeline.COLUMNS
        stage_outputs[name] = df.filter("doc_id < 900").collect()

    def get_doc_ids(stage_name: str) -> list[int]:
        return sorted(row.doc_id for row in stage_outputs[stage_name])

    clean_ids = [i for i in range(130) if i % 5 > 1]
    assert get_doc_ids("quality") == [*clean_ids, 200, 201]
    assert get_doc_ids("line_dedup") == [*clean_ids, 201]
    assert [
        row.doc_id for row in stage_outputs["line_dedup"] if BANNER in row.text
    ] == [102]
    assert all(row.n_chars == len(row.text) for row in stage_outputs["line_dedup"])
    assert get_doc_ids("near_duplicates") == clean_ids
    word_counts = [
        (row.source, len(split_words(row.text))) for row in stage_outputs["mixing"]
    ]
    s0_words, s1_words = (
        sum(n for src, n in word_counts if src == source) for source in ("s0", "s1")
    )
    assert s1_words / s0_words == pytest.approx(2, abs=0.1)
    assert sorted(
        row.doc_id for row in stage_outputs["packing"] if row.start == 0
    ) == get_doc_ids("mixing")


@pytest.mark.parametrize(
    ("name", "count"), [("line_dedup", 7), ("near_duplicates", 7), ("packing", 11)]
)
def test_downstream_stages_handle_edge_case_rows(spark, tmp_path, name, count):
    folder = write_input_folder(spark, tmp_path, EDGE_CASE_ROWS, [])
    df = spark.read.parquet(f"{folder}/documents.parquet")
    assert (
        dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, df, folder).count() == count
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        rows(
            corpus_pipeline.run_pipeline(
                spark, write_input_folder(spark, tmp_path, [], [])
            )
        )
        == []
    )
