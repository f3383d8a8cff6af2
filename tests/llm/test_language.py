"""Test language identification. The small corpora use synthetic languages built from syllables."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stipend.llm import language, queries
from stipend.llm.language import identify_languages, train_language_model, viterbi
from tests.llm.support import EDGE_CASE_ROWS, make_corpus
from tests.support import rows

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni".split(),
    "bb": "sch ber ung ein lich or".split(),
    "cc": "да ни ко ле мо ру".split(),
    "dd": "山 川 日 月 \U00020000".split(),
}


def make_random_text(rng: Random, lang: str, n_words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    examples = [
        (1, make_random_text(rng, lang, 200), lang) for lang in [*SYLLABLES] * 3
    ]
    return train_language_model(
        make_corpus(spark, [*examples, (2, None, "aa"), (3, "x", None)], "lang string")
    )


@pytest.mark.parametrize("penalty", [0, 0.7, 2, 100])
def test_viterbi_matches_exhaustive_search(penalty):
    counts = np.array([3, 0, 6, 1, 6, 2, 5, 0])
    scores = np.random.default_rng(0).normal(size=(3, counts.sum()))
    scores[0, ::4] = -np.inf
    expected = []
    for doc_scores in np.split(scores, np.cumsum(counts)[:-1], axis=1):

        def score_path(path):
            n_switches = sum(
                prev_state != next_state for prev_state, next_state in pairwise(path)
            )
            return (
                sum(doc_scores[state, pos] for pos, state in enumerate(path))
                - penalty * n_switches
            )

        expected += max(product(range(3), repeat=doc_scores.shape[1]), key=score_path)
    assert viterbi(scores, counts, penalty).tolist() == expected


def test_multilingual_text_is_segmented_into_spans(spark, model):
    rng = Random(1)
    segments = [
        (lang, make_random_text(rng, lang, n_words))
        for lang, n_words in zip(SYLLABLES, (9, 40, 1, 5))
    ]
    text = (
        "\U0001f600 12 " + "; ".join(segment.upper() for _, segment in segments) + "!"
    )
    (row,) = identify_languages(make_corpus(spark, [(1, text)]), model).collect()
    assert [
        (span.lang, text[span.start : span.end].lower()) for span in row.spans
    ] == segments
    letter_counts = [len(segment.replace(" ", "")) for _, segment in segments]
    assert (row.lang_pred, row.score) == (
        "bb",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )


def test_switch_penalty_keeps_loanword_in_surrounding_span(spark, model):
    documents_df = make_corpus(spark, [(1, "kakita nitiku orber tanaki kukuna")])
    spans_per_penalty = [
        identify_languages(documents_df, model, penalty).first().spans
        for penalty in (0, 30)
    ]
    assert [[span.lang for span in spans] for spans in spans_per_penalty] == [
        ["aa", "bb", "aa"],
        ["aa"],
    ]


def test_long_text_is_not_truncated(spark, model):
    rng = Random(2)
    text = (
        f"{make_random_text(rng, 'aa', 20_000)} {make_random_text(rng, 'cc', 30_000)}"
    )
    assert rows(
        identify_languages(make_corpus(spark, [(1, text)]), model), "lang_pred"
    ) == [("cc",)]


def test_edge_case_rows_have_defined_results(spark, model):
    documents = [*EDGE_CASE_ROWS, (1, "12 + 3 \u0301 ½"), (2, "αβγ δεζ")]
    actual = rows(
        identify_languages(make_corpus(spark, documents), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert len(actual) == len(documents) and all(
        0 <= score <= 1 for *_, score in actual
    )
    assert actual[:5] == [
        (1, "und", 0),
        (2, "bb", 0),
        *((doc_id, "und", 0) for doc_id in (900, 901, 902)),
    ]
    assert [row for row in actual[5:] if row[1] not in SYLLABLES] == [(906, "und", 0)]


def test_empty_training_set_yields_undetermined_language(spark):
    empty_df = make_corpus(spark, [], "lang string")
    empty_model = train_language_model(empty_df)
    assert rows(identify_languages(empty_df, empty_model)) == []
    assert rows(identify_languages(make_corpus(spark, [(1, "a")]), empty_model))[0][
        :3
    ] == (1, "und", 0)


def test_training_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        train_language_model(
            make_corpus(spark, [(1, "a", "aa"), (2, "b", "bb")], "lang string")
        )


def test_held_out_documents_are_classified_accurately(spark, sample_tables):
    predictions_df = queries.document_languages(spark, sample_tables).filter("held_out")
    eval_df = predictions_df.join(queries.read(spark, sample_tables), "doc_id")
    n_total, n_correct = eval_df.agg(
        F.count("*"), F.count_if(eval_df.lang == eval_df.lang_pred)
    ).first()
    assert n_total > 150 and n_correct / n_total > 0.97
