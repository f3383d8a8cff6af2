"""Test SimHash and Hamming distance search against brute-force reference implementations."""

from itertools import combinations
from random import Random

import pytest
import xxhash

from stipend.llm.__main__ import main
from stipend.llm.fingerprints import (
    find_near_fingerprint_pairs,
    summarize_neighbours,
    simhash,
    table_masks,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_words,
    split_words,
)
from tests.support import rows


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    terms = set(split_words((text or "").lower()))
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term.encode(), 42), min(len(term), 16))
        for term in terms
    ]
    votes = [
        sum(w if term_hash >> bit & 1 else -w for term_hash, w in weighted_hashes)
        for bit in range(64)
    ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def make_clustered_fingerprints() -> list[tuple]:
    rng = Random(1)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flippable_bits = [*rng.sample(range(63), 11), 63]
    fingerprints = [
        to_signed_int64(
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 5)))
        )
        for centre in centres * 60
    ]
    return list(enumerate(fingerprints))


def test_simhash_matches_reference_on_full_texts(spark):
    rng = Random(0)
    texts = {
        count: " ".join(make_random_words(rng, count)) for count in (2, 50, 30_000)
    }
    texts[1] = "Tie tie TOE " + "x" * 99
    result_df = simhash(make_corpus(spark, [*texts.items(), *EDGE_CASE_ROWS]))
    assert rows(result_df) == sorted(
        (doc_id, reference_simhash(text))
        for doc_id, text in (texts | EDGE_CASE_TEXTS).items()
    )


@pytest.mark.parametrize("count", [10, 10**6, 10**9, 10**12])
def test_any_three_bit_flips_leave_a_table_key_unchanged(count):
    masks = table_masks(3, count)
    assert min(reference_hamming_distance(mask, 0) for mask in masks) >= min(
        count.bit_length(), 36
    )
    for flipped_bits in combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in flipped_bits) == 0 for mask in masks)


@pytest.mark.parametrize(("radius", "tile_size"), [(0, 9), (3, 1024), (5, 4)])
def test_finds_each_pair_within_radius_exactly_once(spark, radius, tile_size):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(
        fingerprints, "doc_id long, fingerprint long"
    )
    pairs = combinations(sorted({fingerprint for _, fingerprint in fingerprints}), 2)
    expected = [
        (*pair, reference_hamming_distance(*pair))
        for pair in pairs
        if reference_hamming_distance(*pair) <= radius
    ]
    assert (
        rows(find_near_fingerprint_pairs(fingerprints_df, radius, tile_size))
        == expected
    )


def test_neighbour_counts_include_exact_and_near_duplicates(spark, nothing_is_small):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(
        [*fingerprints, (999, None)], "doc_id long, fingerprint long"
    )
    neighbours = {
        fp: [
            doc_id
            for doc_id, other_fp in fingerprints
            if reference_hamming_distance(fp, other_fp) <= 3
        ]
        for _, fp in fingerprints
    }
    expected = [
        (doc_id, fp, len(neighbours[fp]) - 1, neighbours[fp][0])
        for doc_id, fp in fingerprints
    ]
    assert rows(summarize_neighbours(fingerprints_df, tile_size=8)) == [
        *expected,
        (999, None, None, None),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert rows(summarize_neighbours(simhash(make_corpus(spark, [])))) == []


def test_cli_writes_full_result(spark, tmp_path):
    documents_df = make_corpus(
        spark, [(1, "same words"), (2, "Words same"), (3, "something else")]
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    main(["fingerprint-neighbours", str(tmp_path), f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert rows(output_df, "doc_id", "n_near", "first_near_id") == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 0, 3),
    ]
