"""Tests for passage deduplication against a brute-force sliding-window reference."""

from random import Random

import pytest

from stipend.llm import passages, queries
from stipend.llm.batches import MAX_BATCH_BYTES
from stipend.llm.passages import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    make_corpus,
    make_random_words,
    apply_random_edits,
    split_words,
)
from tests.support import rows


def brute_force_dedup_passages(texts: dict, width: int) -> dict:
    seen, kept_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        duplicate_starts = [i for i, window in enumerate(windows) if window in seen]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        kept_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        seen.update(windows)
    return kept_words


def make_overlapping_texts(width: int) -> dict:
    rng = Random(width)
    common = make_random_words(rng, width + 9)
    base = make_random_words(rng, 6 * width)
    documents = [base, base, ["la"] * 3 * width, ["la"] * width, ["la", "li"] * width]
    documents += [apply_random_edits(rng, base, num_edits) for num_edits in range(1, 9)]
    documents += [rng.choices(["la", "li"], k=3 * width) for _ in range(5)]
    for _ in range(40):
        span = common[rng.randint(0, 9) :][: width + rng.randint(-1, 9)]
        documents.append(
            [*make_random_words(rng, width), *span, *make_random_words(rng, 3), *span]
        )
    documents.append([*make_random_words(rng, 60_000), *base])
    rng.shuffle(documents)
    texts = (
        "".join(word + rng.choice("  \n\t") for word in words) for words in documents
    )
    return dict(enumerate(texts, start=-5))


@pytest.mark.parametrize(("width", "group"), [(50, 10_000), (50, 3), (7, 2), (1, 50)])
def test_passage_deduplication_matches_brute_force(spark, width, group):
    texts = make_overlapping_texts(width)
    deduped_df = remove_repeated_passages(
        make_corpus(spark, [*texts.items(), *EDGE_CASE_ROWS]), width, group
    )
    texts |= EDGE_CASE_TEXTS
    actual = [(*row[:3], split_words(row.text)) for row in deduped_df.collect()]
    assert sorted(actual) == [
        (
            doc_id,
            len(split_words(texts[doc_id])),
            len(split_words(texts[doc_id])) - len(kept_words),
            kept_words,
        )
        for doc_id, kept_words in brute_force_dedup_passages(texts, width).items()
    ]


def test_reports_removed_spans_and_preserves_surrounding_whitespace(
    spark, nothing_is_small
):
    documents = [
        (1, "a b c a b c"),
        (2, "x\n\na  b\tc y a b c"),
        (3, None),
        (4, "A b c"),
    ]
    assert rows(remove_repeated_passages(make_corpus(spark, documents), width=3)) == [
        (1, 6, 0, [], "a b c a b c"),
        (2, 8, 6, [(1, 3), (5, 3)], "x\n\n y "),
        (3, 0, 0, [], None),
        (4, 3, 0, [], "A b c"),
    ]


def test_skewed_passage_is_spread_across_groups(spark):
    documents_df = make_corpus(
        spark, [(i, "the same five words again") for i in range(2000)]
    )
    candidates_df = passages._find_candidate_segments(
        documents_df.select("doc_id", "text"), 5, 10_000
    )
    group_counts_df = (
        candidates_df.selectExpr("inline(stretches)").groupBy("group").count()
    )
    assert max(rows(group_counts_df, "count")) < (400,)
    deduped_df = remove_repeated_passages(documents_df, width=5)
    assert rows(deduped_df.filter("n_removed = 0"), "doc_id") == [(0,)]


@pytest.mark.parametrize("group", [2, 10_000])
def test_anchor_splitting_does_not_miss_later_occurrences_in_document(spark, group):
    passage = make_random_words(Random(1), 30)
    texts = {i: " ".join([*passage, f"own{i}", *passage[i : i + 5]]) for i in range(20)}
    # Pad each copy so it gets its own automaton, isolated from the other copies' passages.
    texts |= dict.fromkeys(range(20, 32), "a b c d e f g " * 3 + " " * MAX_BATCH_BYTES)
    deduped_df = remove_repeated_passages(make_corpus(spark, texts.items()), 5, group)
    actual = {row.doc_id: split_words(row.text) for row in deduped_df.collect()}
    assert actual == brute_force_dedup_passages(texts, 5)


def test_empty_corpus_returns_no_rows(spark):
    assert rows(remove_repeated_passages(make_corpus(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_tables):
    result_df = queries.repeated_passages(spark, sample_tables)
    assert_equals_sql(result_df, sample_tables, "repeated_passages")
