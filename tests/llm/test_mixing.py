"""Test hash-threshold source mixing against hand-computed targets and a sort-based reference."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from stipend.llm import mixing, queries
from stipend.llm.mixing import apply_mix, cyclic_weights, named_weights, plan_mix
from tests.llm.support import EDGE_CASE_ROWS, make_corpus
from tests.support import rows


def make_corpus_by_source(spark, sizes):
    documents = [
        (doc_id, "w " * size, source) for doc_id, (source, size) in enumerate(sizes)
    ]
    return make_corpus(spark, documents, "source string")


def collect_targets(plan_df):
    return dict(rows(plan_df, "source", "target"))


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    documents_df = make_corpus_by_source(
        spark, [("B", 700), ("a", 10), ("é", 100), (None, 190)]
    )
    plan_df = plan_mix(documents_df, cyclic_weights(1, 2, 3))
    assert collect_targets(plan_df) == pytest.approx(
        {"B": 335, "a": 30, "é": 300, None: 335}
    )


def test_zero_weight_and_empty_sources_are_not_sampled(spark):
    documents_df = make_corpus_by_source(
        spark, [("a", 10), ("b", 100), ("c", 0), (None, 5)]
    )
    plan_df = plan_mix(documents_df, named_weights({"a": 1, "c": 5, None: 2}))
    assert rows(plan_df, "source", "target", "copies") == [
        ("a", 30, 3),
        ("b", 0, 0),
        ("c", 0, 0),
        (None, 15, 3),
    ]


@pytest.mark.parametrize("bucket_bits", [10, 4])
def test_thresholds_match_sorted_reference_and_samples_nest_across_budgets(
    spark, request, monkeypatch, bucket_bits
):
    if bucket_bits == 4:
        request.getfixturevalue("nothing_is_small")
    monkeypatch.setattr(mixing, "BUCKET_BITS", bucket_bits)
    rng, budgets = Random(0), (0.1, 0.5, 1.0)
    sources = rng.choices(["hot", "mid", "rare", None], [70, 20, 1, 9], k=4000)
    documents_df = make_corpus_by_source(
        spark, [(source, rng.randrange(30)) for source in sources]
    )
    plan_df = plan_mix(documents_df, cyclic_weights(1, 2, 3), budgets)
    hash_ordered_df = plan_df.orderBy(
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(0)), 1), "budget"
    )
    cumulative_sizes, prev_copies = Counter(), {}
    for row in hash_ordered_df.filter("size > 0").collect():
        epochs, remainder = divmod(row.target, row.source_size)
        assert row.copies == epochs + (
            cumulative_sizes[row.source, row.budget] + row.size / 2 <= remainder
        )
        assert prev_copies.get(row.doc_id, 0) <= row.copies <= 3
        cumulative_sizes[row.source, row.budget] += row.size
        prev_copies[row.doc_id] = row.copies
    assert len(cumulative_sizes) == 4 * len(budgets)


def test_apply_mix_upsamples_full_rows_and_handles_edge_cases(spark):
    edge_case_rows = [(*row, None) for row in EDGE_CASE_ROWS]
    documents_df = make_corpus(
        spark, [*edge_case_rows, (1, "w " * 1000, "large")], "source string"
    )
    plan_df = plan_mix(documents_df, named_weights({}, default=1))
    mixed_df = apply_mix(documents_df, plan_df)
    assert [size for _, size in rows(plan_df, "doc_id", "size")] == [
        1000,
        0,
        0,
        0,
        1,
        5,
        2,
        2,
    ]
    assert mixed_df.columns == documents_df.columns
    expected = [
        (1, "clash"),
        *((doc_id, "clash") for doc_id in range(900, 907) for _ in range(3)),
    ]
    assert rows(mixed_df, "doc_id", "copies") == expected


def test_empty_corpus_returns_no_rows(spark):
    empty_df = make_corpus_by_source(spark, [])
    assert rows(apply_mix(empty_df, plan_mix(empty_df, cyclic_weights(1)))) == []


def test_sampled_size_is_close_to_target_for_each_source(spark, sample_tables):
    mix_df = queries.source_mix(spark, sample_tables)
    source_stats = rows(
        mix_df.groupBy("source", "target").agg(
            F.sum("taken"), F.max("size"), F.sum("size")
        )
    )
    assert all(
        abs(sampled_size - target) <= max_doc_size / 2
        for _, target, sampled_size, max_doc_size, _ in source_stats
    )
    assert sum(row[1] for row in source_stats) == pytest.approx(
        sum(row[4] for row in source_stats)
    )
