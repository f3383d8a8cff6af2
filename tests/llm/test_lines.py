"""Test near-duplicate line removal against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from stipend.llm import lines
from stipend.llm.arrays import window_hashes
from stipend.llm.edits import edit_distance
from stipend.llm.lines import line_fingerprints, remove_repeated_lines
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_corpus,
    reference_connected_components,
    make_random_words,
    apply_random_edits,
)
from tests.support import rows


def normalize_line(line: str) -> str:
    return re.sub(
        r"\d", "0", "".join(char.lower()[0] for char in line if char.isalnum())
    )


def ngram_width_for_length(length: int) -> int:
    return 2 + sum(length >= 3**power for power in range(3, 13))


def candidate_ngram_widths(normalized: str, similarity: float) -> set[int]:
    return {
        ngram_width_for_length(length)
        for length in range(len(normalized) + 1)
        if length / len(normalized) >= similarity
    }


def simhash_bits(normalized: str, width: int | None = None) -> np.ndarray:
    width = width or ngram_width_for_length(len(normalized))
    ngram_hashes = window_hashes(
        np.array([ord(char) for char in f"{normalized}\n"]), width
    )
    votes = (
        np.outer(ngram_hashes.astype(np.uint32), lines.VOTE_MULTIPLIERS)
        & lines.FINITE_FLOAT_MASK
    )
    return votes.view(np.float32).sum(axis=0, dtype=float) > 0


def brute_force_dedup_lines(texts: dict, radius: int, similarity: float) -> list[tuple]:
    normalized_lines = {
        normalize_line(line)
        for text in texts.values()
        for line in (text or "").split("\n")
    }
    bits = {
        normalized: {
            width: simhash_bits(normalized, width)
            for width in candidate_ngram_widths(normalized, similarity)
        }
        for normalized in normalized_lines
        if normalized
    }
    similar_pairs = [
        (left, right)
        for left, right in combinations(bits, 2)
        if any(
            np.count_nonzero(bits[left][width] != bits[right][width]) <= radius
            for width in bits[left].keys() & bits[right].keys()
        )
        and 1 - edit_distance(left, right) / max(len(left), len(right)) >= similarity
    ]
    assert len(similar_pairs) > 50
    components = reference_connected_components(normalized_lines, similar_pairs)
    seen = set()
    cleaned = []
    for doc_id, text in sorted(texts.items()):
        doc_lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in doc_lines:
            if not normalize_line(line) or components[normalize_line(line)] not in seen:
                retained_lines.append(line)
            seen.add(components[normalize_line(line)])
        cleaned.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    return cleaned


def make_texts_with_similar_lines() -> dict:
    rng = Random(3)
    originals = [make_random_words(rng, count) for count in (1, 2, 9, 40, 80)]
    all_lines = [
        " ".join(apply_random_edits(rng, words, 1))
        for words in originals
        for _ in range(25)
    ]
    all_lines += [
        " ".join(apply_random_edits(rng, originals[-1], 2)) for _ in range(150)
    ]
    all_lines += ["", "---", "x", "Page 1", "page 2"] * 3 + rng.sample(all_lines, 30)
    rng.shuffle(all_lines)
    return {
        start - 20: "\n".join(all_lines[start : start + 5])
        for start in range(0, len(all_lines), 5)
    }


def run_line_dedup(spark, documents, **options):
    result_df = remove_repeated_lines(make_corpus(spark, documents), **options)
    return rows(result_df, "doc_id", "text", "n_lines", "n_removed")


@pytest.mark.parametrize(("radius", "similarity"), [(2, 0.8), (6, 0.99)])
def test_keeps_one_line_per_connected_component(spark, radius, similarity):
    texts = make_texts_with_similar_lines()
    actual = run_line_dedup(
        spark, [*texts.items(), *EDGE_CASE_ROWS], radius=radius, similarity=similarity
    )
    assert actual == brute_force_dedup_lines(
        texts | EDGE_CASE_TEXTS, radius, similarity
    )


def test_result_is_unchanged_with_small_buckets_and_shards(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(lines, "SMALL_BUCKET", 3)
    monkeypatch.setattr(lines, "ENTRIES_PER_SHARD", 100)
    texts = make_texts_with_similar_lines()
    assert run_line_dedup(spark, texts.items()) == brute_force_dedup_lines(
        texts, 4, 0.8
    )


def test_normalizes_case_digits_and_punctuation_and_preserves_other_columns(spark):
    documents_df = make_corpus(
        spark, [(2, "© 2024, ACME!\r\n\nown\n}\nOwn."), (1, "2031 acme\n\n}")]
    )
    result_df = remove_repeated_lines(documents_df)
    assert result_df.columns == [*documents_df.columns, "n_lines"]
    assert rows(result_df, "doc_id", "text", "n_removed", "lines") == [
        (1, "2031 acme\n\n}", 0, "clash"),
        (2, "\nown\n}", 2, "clash"),
    ]


def test_long_lines_and_texts_are_not_truncated(spark):
    rng = Random(4)
    prefix, suffix, other_suffix = (
        " ".join(make_random_words(rng, 4000)) for _ in range(3)
    )
    documents = [
        (1, prefix + suffix),
        (2, f"x{prefix}{suffix}y"),
        (3, prefix + other_suffix),
    ]
    actual = run_line_dedup(spark, [*documents, (4, "again\n" * 50_000)])
    assert [row[3] for row in actual] == [0, 1, 0, 49_999]


def test_fingerprint_hamming_distances_match_reference(spark):
    rng = Random(5)
    texts = [" ".join(make_random_words(rng, count)) for count in (2, 30, 43, 900)]
    actual = rows(
        line_fingerprints(make_corpus(spark, enumerate(texts))), "doc_id", "fingerprint"
    )
    for (left_id, a), (right_id, b) in combinations(actual, 2):
        differing_bits = simhash_bits(normalize_line(texts[left_id])) != simhash_bits(
            normalize_line(texts[right_id])
        )
        assert ((a ^ b) % 2**64).bit_count() == differing_bits.sum()


@pytest.mark.parametrize(("words", "recall"), [(10, 0.55), (40, 0.9)])
def test_radius_includes_most_typos_and_excludes_unrelated_lines(spark, words, recall):
    rng = Random(6)
    originals = [" ".join(make_random_words(rng, words)) for _ in range(400)]
    typos = [f"{line[:20]}y{line[21:]}" for line in originals]
    fingerprints_df = line_fingerprints(
        make_corpus(spark, enumerate(originals + typos))
    )
    fingerprints = np.array(rows(fingerprints_df, "doc_id", "fingerprint"))[
        :, 1
    ].astype(np.uint64)
    original_fps, typo_fps = np.split(fingerprints, 2)
    assert np.mean(np.bitwise_count(original_fps ^ typo_fps) <= 4) > recall
    assert np.bitwise_count(original_fps ^ np.roll(original_fps, 1)).min() > 12


def make_length_boundary_pairs(
    rng: Random, boundary: int, n_edits: int, count: int
) -> list[tuple[str, str]]:
    """Pair random lines of `boundary - 1` letters with copies that have `n_edits` insertions."""
    pairs = []
    for _ in range(count):
        original = "".join(rng.choices(ascii_lowercase, k=boundary - 1))
        pos = rng.randrange(boundary)
        inserted = "".join(rng.choices(ascii_lowercase, k=n_edits))
        pairs.append((original, original[:pos] + inserted + original[pos:]))
    return pairs


def test_edit_similarity_determines_matches_across_ngram_width_boundaries(spark):
    rng, pairs = Random(7), []
    for boundary in (27, 81, 243, 729):
        max_edits = (boundary - 1) // 4
        for n_edits in (1, 2, max_edits, max_edits + 1):
            insertion_pair, deletion_pair = make_length_boundary_pairs(
                rng, boundary, n_edits, 2
            )
            pairs += [insertion_pair, deletion_pair[::-1]]
    expected_matches = [
        5 * edit_distance(*pair) <= max(map(len, pair)) for pair in pairs
    ]
    # At the maximum radius, related fingerprints match even after many edits; unrelated ones do not.
    actual = run_line_dedup(spark, enumerate(map("\n".join, pairs)), radius=16)
    assert [row[3] for row in actual] == expected_matches


def test_single_insertion_recall_is_stable_across_ngram_width_boundaries(spark):
    rng, boundaries = Random(8), (27, 81, 243, 729)
    lengths = [boundary - offset for offset in (0, 1) for boundary in boundaries]
    pairs = [
        pair
        for length in lengths
        for pair in make_length_boundary_pairs(rng, length, 1, 200)
    ]
    actual = run_line_dedup(spark, enumerate(map("\n".join, pairs)))
    recall_across, recall_below = np.reshape(
        [row[3] for row in actual], (2, len(boundaries), -1)
    ).mean(axis=2)
    assert (recall_below > 0.5).all()
    assert (recall_across > recall_below - 0.1).all()


def test_empty_corpus_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []
