"""Grade document quality with ordinal regression on hashed full-text features."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipend.llm.arrays import (
    parent_indices,
    concat_ranges,
    find_runs,
    mix64,
    span_hashes,
    find_true_spans,
    window_hashes,
)
from stipend.llm.batches import Batches, build_list_array, split_batches
from stipend.llm.corpus import deduplicate_by_id
from stipend.llm.ordinal import OrdinalModel, lookup_features, fit_ordinal
from stipend.llm.text import WORD_PATTERN, Words

MODEL_SCHEMA = "grades array<long>, thresholds array<double>, features array<int>, weights array<double>"

STEM_BYTES = (5, 7)

# The second and third occurrences of a word or stem are separate features.
MAX_FEATURE_COUNT = 3

# A text gets one feature per threshold reached by a word shape's frequency or its repetition ratio.
SHAPE_SHARE_BINS = (0.05, 0.15, 0.3, 0.6)
REPEAT_SHARE_BINS = (0.1, 0.2, 0.35, 0.5, 0.65, 0.8)
REPEAT_WIDTHS = (2, 5)

# Maps each byte to its character class in a word shape. All non-ASCII bytes share one class.
BYTE_SHAPE_TABLE = np.minimum(np.arange(256), 0x80)
for _kind, _last in ("az", "AZ", "09"):
    BYTE_SHAPE_TABLE[ord(_kind) : ord(_last) + 1] = ord(_kind)


def _feature_keys(row: np.ndarray, values: np.ndarray, family: int) -> np.ndarray:
    """Pack the row index into the high 32 bits and a hash of (family, value) into the low 32.

    Hashes are spaced `MAX_FEATURE_COUNT` apart to leave room for occurrence counts.
    """
    hashed = mix64(values.astype(np.uint64) + np.uint64(family << 48)) >> np.uint64(35)
    return row << 32 | hashed.view(np.int64) * MAX_FEATURE_COUNT


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each text's distinct features, ordered by row.

    Features cover lowercased words without punctuation, their stems, frequent word shapes (such as
    `Aa.` or `AA!`), and the text's n-gram repetition ratios.
    """
    words = Words(texts)
    lowered = words.data | ((words.data < 0x80).view(np.uint8) << 5)
    starts, ends = find_true_spans(
        (lowered >= 0x80) | ((lowered >= ord("a")) & (lowered <= ord("z")))
    )
    row = parent_indices(np.diff(np.searchsorted(starts, words.byte_bounds)))
    families = [(row, span_hashes(lowered, starts, ends))]
    for stem_len in STEM_BYTES:
        long_words = np.flatnonzero(ends - starts > stem_len)
        families.append(
            (
                row[long_words],
                span_hashes(lowered, starts[long_words], starts[long_words] + stem_len),
            )
        )

    shape_keys = parent_indices(words.counts)
    for positions in (
        words.starts,
        np.minimum(words.starts + 1, words.ends - 1),
        words.ends - 1,
    ):
        shape_keys = shape_keys << 8 | BYTE_SHAPE_TABLE[words.data[positions]]
    shape_keys, counts = np.unique(shape_keys, return_counts=True)
    for threshold in SHAPE_SHARE_BINS:
        frequent = shape_keys[
            counts >= np.maximum(threshold * words.counts[shape_keys >> 24], 2)
        ]
        families.append((frequent >> 24, frequent & 0xFFFFFF))

    hashes = words.hashes()
    for width in REPEAT_WIDTHS:
        positions, n_windows = words.windows(width)
        ngrams = np.sort(
            _feature_keys(
                parent_indices(n_windows), window_hashes(hashes, width)[positions], 0
            )
        )
        n_repeats = n_windows - np.bincount(
            ngrams[find_runs(ngrams)[0]] >> 32, minlength=len(texts)
        )
        for threshold in REPEAT_SHARE_BINS:
            repetitive_rows = np.flatnonzero(n_repeats > threshold * n_windows)
            families.append((repetitive_rows, np.zeros_like(repetitive_rows)))

    keys = np.sort(
        np.concatenate(
            [_feature_keys(*arrays, family) for family, arrays in enumerate(families)]
        )
    )
    run_starts, counts = find_runs(keys)
    capped_counts = np.minimum(counts, MAX_FEATURE_COUNT)
    keys = concat_ranges(keys[run_starts], capped_counts)
    return keys >> 32, keys.astype(np.int32)


def _featurize_batches(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        row, features = text_features(batch["text"])
        feature_lists = build_list_array(
            np.bincount(row, minlength=len(batch)), features
        )
        yield batch.drop_columns("text").append_column("features", feature_lists)


def _fit_partition(batches: Batches, penalty: float) -> Batches:
    examples = {
        (doc_id.as_py(), grade.as_py()): features.values.to_numpy()
        for batch in batches
        for doc_id, grade, features in zip(*batch.columns)
    }
    sorted_keys = sorted(examples)
    grades = np.array([grade for _, grade in sorted_keys], np.int64)
    model = fit_ordinal([examples[key] for key in sorted_keys], grades, penalty)
    dtypes = (pa.int64(), pa.float64(), pa.int32(), pa.float64())
    fields = zip(vars(model).items(), dtypes, strict=True)
    yield pa.record_batch(
        {name: pa.array([values], pa.list_(dtype)) for (name, values), dtype in fields}
    )


def train_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    penalty: float = 1.0,
) -> OrdinalModel:
    """Fit a model to `ratings` (`doc_id`, integer `grade`; higher is better).

    Training runs in a single task on the features of at most `max_examples` ratings, sampled by a
    hash of the id. A document may have several grades, each of which counts once. Null grades and
    ratings of missing or blank texts are excluded.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    sampled_ratings = (
        ratings.select(F.col("doc_id").cast("long"), F.col("grade").cast("long"))
        .dropna()
        .distinct()
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "grade")
        .limit(max_examples)
    )
    rated_texts = texts.join(F.broadcast(sampled_ratings), "doc_id").filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    examples = rated_texts.mapInArrow(
        _featurize_batches, "doc_id long, grade long, features array<int>"
    )
    (model,) = (
        examples.repartition(1)
        .mapInArrow(partial(_fit_partition, penalty=penalty), MODEL_SCHEMA)
        .collect()
    )
    features = np.array(model.features, np.int32)
    weights = np.array(model.weights)
    return OrdinalModel(model.grades, model.thresholds, features, weights)


def grade_documents(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `expected_grade`, the `tail_probability` P(grade >= `min_grade`), and a `keep` flag.

    `keep` is true when that probability is at least `min_probability`. Existing columns with these
    names are overwritten and all others are preserved. Rows are scored independently, regardless of
    id and without a shuffle. A null, empty or blank text gets a null grade and is not kept. A model
    trained on no ratings also produces null grades, but keeps every text that contains a word.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )

    def score_batches(texts: pa.Array) -> Iterator[np.ndarray]:
        vocabulary, weights = broadcast_model.value
        for batch in split_batches([pa.record_batch({"text": texts})]):
            row, features = text_features(batch["text"])
            matched, weight_indices = lookup_features(vocabulary, features)
            yield np.bincount(row[matched], weights[weight_indices], len(batch))

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *score_batches(texts)]))

    has_words = F.coalesce(F.col("text").rlike(WORD_PATTERN), F.lit(False))
    expected_grade, tail_prob = _grade_distribution(
        score_texts("text"), model, min_grade
    )
    return documents.withColumns(
        {
            "expected_grade": F.when(has_words, expected_grade),
            "tail_probability": F.when(has_words, tail_prob),
            "keep": has_words & F.coalesce(tail_prob >= min_probability, F.lit(True)),
        }
    )


def _grade_distribution(
    score: Column, model: OrdinalModel, min_grade: int
) -> tuple[Column, Column]:
    """Return the expected grade and P(grade >= `min_grade`) for a score."""
    if not model.grades:
        return F.lit(None).cast("double"), F.lit(None).cast("double")
    tail_probs = [
        F.lit(1.0),
        *((1 + F.tanh((score - threshold) / 2)) / 2 for threshold in model.thresholds),
    ]
    deltas = [high - low for low, high in pairwise([0, *model.grades])]
    passing_probs = (
        prob for grade, prob in zip(model.grades, tail_probs) if grade >= min_grade
    )
    return sum(delta * prob for delta, prob in zip(deltas, tail_probs)), next(
        passing_probs, F.lit(0.0)
    )
