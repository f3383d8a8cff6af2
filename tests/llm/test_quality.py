"""Tests for the ordinal quality model. All texts, including junk and toxic ones, are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stipend.llm import queries
from stipend.llm.ordinal import fit_ordinal
from stipend.llm.quality import grade_documents, train_quality_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_random_words,
    split_words,
)
from tests.support import rows

GRADES = (1, 3, 5)


def make_graded_text(rng: Random, grade: int, num_words: int = 60) -> str:
    words = make_random_words(rng, num_words)
    if grade == 1:
        return "!! ".join(words).upper()
    return " ".join([*words, "Blockhead,"] if grade == 3 else words)


def make_ratings_df(spark, ratings):
    return spark.createDataFrame(list(ratings), "doc_id long, grade int")


@pytest.fixture(scope="module")
def rated(spark):
    rng = Random(0)
    ratings = list(enumerate(GRADES * 60))
    documents = [(doc_id, make_graded_text(rng, grade)) for doc_id, grade in ratings]
    edge_case_ratings = [(0, 1), (1, None), (None, 9), (777, 9), (900, 9), (901, 9)]
    return make_corpus(spark, [*documents, *EDGE_CASE_ROWS]), make_ratings_df(
        spark, [*ratings, *edge_case_ratings]
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2, -1.5, 1])
    thresholds = [-1, 0.5, 2.5]
    features = rng.random((20_000, 3)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    model = fit_ordinal(
        [np.flatnonzero(row) for row in features], 2 * grades, penalty=1
    )
    assert model.grades == [0, 2, 4, 6]
    assert model.weights == pytest.approx(weights, abs=0.08)
    assert model.thresholds == pytest.approx(thresholds, abs=0.08)


def test_predicts_grade_and_tail_probability_for_unseen_texts(spark, rated):
    rng = Random(1)
    model = train_quality_model(*rated)
    documents_df = make_corpus(
        spark, [(grade, make_graded_text(rng, grade)) for grade in GRADES * 10]
    )
    for min_grade in (3, 4):
        graded_df = grade_documents(documents_df, model, min_grade=min_grade)
        assert graded_df.columns == [
            *documents_df.columns,
            "expected_grade",
            "tail_probability",
        ]
        for row in graded_df.collect():
            assert row.expected_grade == pytest.approx(row.doc_id, abs=0.9)
            assert (
                row.keep == (row.tail_probability >= 0.5) == (row.doc_id >= min_grade)
            )


def test_last_word_of_long_text_affects_grade(spark, rated):
    text = make_graded_text(Random(2), 5, 100_000)
    documents_df = make_corpus(spark, [(1, text), (2, f"{text} blockhead")])
    graded_df = grade_documents(documents_df, train_quality_model(*rated), 5)
    (_, clean_grade), (_, toxic_grade) = rows(graded_df, "doc_id", "expected_grade")
    assert toxic_grade < clean_grade


def test_training_sample_is_bounded_and_partition_invariant(rated):
    documents_df, ratings_df = rated
    model_a, model_b = (
        train_quality_model(documents_df.repartition(n), ratings_df, 90) for n in (1, 5)
    )
    assert (
        model_a.thresholds == model_b.thresholds
        and model_a.weights.tolist() == model_b.weights.tolist()
    )
    assert (
        len(train_quality_model(documents_df, ratings_df, max_examples=1).grades) == 1
    )


@pytest.mark.parametrize(
    ("known", "worded"),
    [([], (None, None, True)), ([(903, 5)], (5, 1, True)), ([(903, 1)], (1, 0, False))],
)
def test_handles_edge_case_rows_with_empty_or_single_class_ratings(
    spark, known, worded
):
    documents_df = make_corpus(spark, EDGE_CASE_ROWS)
    graded_df = grade_documents(
        documents_df,
        train_quality_model(documents_df, make_ratings_df(spark, known)),
        3,
    )
    actual = rows(graded_df, "text", "expected_grade", "tail_probability", "keep")
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all(
        row[1:] == (worded if split_words(row[0]) else (None, None, False))
        for row in actual
    )


def test_predicts_mean_grade_when_two_examples_share_no_features(spark):
    documents_df = make_corpus(spark, EDGE_CASE_ROWS)
    model = train_quality_model(
        documents_df, make_ratings_df(spark, [(903, 0), (905, 4)])
    )
    assert rows(grade_documents(documents_df, model, 4), "expected_grade")[0] == (
        pytest.approx(2),
    )


def test_empty_corpus_returns_no_rows(spark, rated):
    empty_df = make_corpus(spark, [])
    assert (
        rows(grade_documents(empty_df, train_quality_model(empty_df, rated[1]), 3))
        == []
    )


def test_held_out_documents_are_kept_only_if_clean(spark, data_root):
    documents_df, labels_df = (
        queries.read(spark, str(data_root / "sf0.1"), t)
        for t in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    graded_df = queries.grade_with_labels(documents_df, labels_df.filter(~is_held_out))
    graded_df = graded_df.join(labels_df.filter(is_held_out), "doc_id")
    category = F.expr(
        "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END"
    )
    keep_rates = dict(
        rows(graded_df.groupBy(category).agg(F.mean(F.col("keep").cast("int"))))
    )
    assert (
        keep_rates["clean"] > 0.98
        and keep_rates["junk"] < 0.05
        and keep_rates["toxic"] < 0.02
    )
