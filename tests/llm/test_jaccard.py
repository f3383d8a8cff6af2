"""Test the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, product
from random import Random

import pytest

from stipend.llm import jaccard, linking, parcels, queries
from stipend.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_join
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_equals_sql,
    make_corpus,
    reference_connected_components,
    make_random_words,
    apply_random_edits,
    split_words,
)
from tests.support import rows


def reference_shingles_and_pairs(
    texts: dict, width: int, threshold: str
) -> tuple[dict, dict]:
    """Return each text's shingles and each matching pair's Jaccard similarity, lower ID first."""
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    similar_pairs = {
        (left_id, right_id): overlap / (len(a) + len(b) - overlap)
        for (left_id, a), (right_id, b) in combinations(sorted(shingle_sets.items()), 2)
        if (overlap := len(a & b))
        and overlap >= Fraction(threshold) * (len(a) + len(b) - overlap)
    }
    return shingle_sets, similar_pairs


def brute_force_clusters(texts: dict, width: int, threshold: str) -> list[tuple]:
    shingle_sets, similar_pairs = reference_shingles_and_pairs(texts, width, threshold)
    components = reference_connected_components(shingle_sets, similar_pairs)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    )


def make_near_duplicate_texts(seed: int) -> dict:
    """Generate duplicates, variants of a base text, edit chains and small-vocabulary texts."""
    rng = Random(seed)
    base_words, chain_words, long_words = (
        make_random_words(rng, count) for count in (90, 70, 50_000)
    )
    documents = [base_words] * 4 + [
        apply_random_edits(rng, base_words, rng.randint(1, 5)) for _ in range(80)
    ]
    documents += [
        chain_words := apply_random_edits(rng, chain_words, 1) for _ in range(40)
    ]
    documents += [base_words[:length] for length in range(1, 90, 3)]
    documents += [
        rng.choices(["a", "A", "b"], k=rng.randint(1, 24)) for _ in range(100)
    ]
    documents += [
        long_words,
        make_random_words(rng, 3000) + long_words[3000:],
        ["É"],
        ["é"],
        ["ONE"],
    ]
    rng.shuffle(documents)
    return dict(enumerate(map(" ".join, documents), start=-9))


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (3, "0.5"), (2, "1")])
def test_components_match_brute_force(spark, width, threshold):
    texts = make_near_duplicate_texts(width)
    components_df = jaccard_components(
        make_corpus(spark, [*texts.items(), *EDGE_CASE_ROWS]), width, float(threshold)
    )
    assert rows(components_df) == brute_force_clusters(
        texts | EDGE_CASE_TEXTS, width, threshold
    )


def test_class_links_expand_to_exactly_the_similar_pairs(spark, at_any_size):
    texts = make_near_duplicate_texts(4)
    join_result = jaccard_join(make_corpus(spark, [*texts.items(), *EDGE_CASE_ROWS]))
    shingle_sets, expected = reference_shingles_and_pairs(
        texts | EDGE_CASE_TEXTS, 5, "0.8"
    )
    degrees = Counter(doc_id for pair in expected for doc_id in pair)
    assert rows(join_result.members, "doc_id", "n_shingles", "n_links") == sorted(
        (doc_id, len(shingles), degrees[doc_id])
        for doc_id, shingles in shingle_sets.items()
    )
    classes, links = {}, rows(join_result.links)
    for class_id, doc_id in rows(join_result.members, "class_id", "doc_id"):
        classes.setdefault(class_id, []).append(doc_id)
    assert all(class_id == min(members) for class_id, members in classes.items())
    assert len({frozenset(link[:2]) for link in links}) == len(links) < len(expected)
    assert expected == {
        (min(pair), max(pair)): similarity
        for left_id, right_id, similarity in links
        for pair in product(classes[left_id], classes[right_id])
        if pair[0] != pair[1]
    }


def test_exact_duplicates_collapse_to_one_link(spark):
    join_result = jaccard_join(
        make_corpus(spark, [(doc_id, "the same few words") for doc_id in range(5000)])
    )
    assert rows(join_result.links) == [(0, 0, 1.0)]
    assert set(rows(join_result.members, "class_id", "n_links")) == {(0, 4999)}


def test_result_is_unchanged_with_small_shards_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    monkeypatch.setattr(jaccard, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(linking, "POSTINGS_PER_TILE", 7)
    monkeypatch.setattr(linking, "PAIRS_PER_CALL", 20)
    texts = make_near_duplicate_texts(1)
    assert rows(
        jaccard_components(make_corpus(spark, texts.items()))
    ) == brute_force_clusters(texts, 5, "0.8")


def test_components_merge_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(linking, "EDGES_PER_TASK", 4)
    words = make_random_words(Random(0), 200)
    chain = [
        (doc_id, " ".join(words[5 * doc_id : 5 * doc_id + 60])) for doc_id in range(12)
    ]
    assert (
        rows(jaccard_components(make_corpus(spark, chain)), "component_id")
        == [(0,)] * 12
    )


def test_similarity_threshold_is_inclusive(spark, nothing_is_small):
    words = make_random_words(Random(0), 14)
    documents = [
        (1, " ".join(words)),
        (2, " ".join(words[:12])),
        (3, " ".join(words[3:])),
    ]
    assert rows(jaccard_components(make_corpus(spark, documents))) == [
        (1, 10, 1),
        (2, 8, 1),
        (3, 7, 3),
    ]


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    rng, pair_counts = Random(2), []
    base_words = make_random_words(rng, 200)
    original_verified = linking.SimilarityJoin.verified

    def verified_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(linking.SimilarityJoin, "verified", verified_spy)
    cluster_df = make_corpus(
        spark,
        [
            (doc_id, " ".join(apply_random_edits(rng, base_words, 2)))
            for doc_id in range(3000)
        ],
    )
    deduplicated_df = drop_near_duplicates(cluster_df)
    assert deduplicated_df.columns == cluster_df.columns and rows(
        deduplicated_df, "doc_id", "group"
    ) == [(0, "clash")]
    assert sum(pair_counts) < 2 * 3000


def test_empty_corpus_returns_no_rows(spark):
    assert rows(jaccard_components(make_corpus(spark, []))) == []
    assert [rows(df) for df in jaccard_join(make_corpus(spark, []))] == [[], []]


def test_near_duplicate_groups_matches_reference_sql(spark, sample_tables):
    result_df = queries.near_duplicate_groups(spark, sample_tables)
    assert_equals_sql(result_df, sample_tables, "near_duplicate_groups")
