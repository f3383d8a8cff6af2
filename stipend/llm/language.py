"""Span-level language identification.

A word's script rules out languages that are not written in it. The remaining languages score the
word by its character trigrams, and Viterbi decoding finds the highest-scoring label sequence,
with a penalty for each language switch.
"""

from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipend.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from stipend.llm.batches import Batches, split_batches, build_struct_list_array
from stipend.llm.text import SPACE, code_points, folding_table

UNDETERMINED = "und"

# The main Unicode blocks of each script. Letters outside them are assigned to OTHER_SCRIPT.
SCRIPTS = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
OTHER_SCRIPT = len(SCRIPTS) + 1

# Minimum share of a language's letters for a script to count as one it is written in.
MIN_SCRIPT_SHARE = 0.01

# Counter layout: trigram counts, then one letter count per script. Script 0 means non-letter.
TRIGRAM_BITS = 16
NUM_TRIGRAM_BUCKETS = 1 << TRIGRAM_BITS
NUM_COUNTERS = NUM_TRIGRAM_BUCKETS + OTHER_SCRIPT + 1
SMOOTHING = 0.01 / NUM_TRIGRAM_BUCKETS

# Caps the broadcast model at 64 MB.
MAX_LANGUAGES = 256

# Viterbi decodes all texts in a batch together, so its tables grow with languages times bytes.
MAX_DECODE_CELLS = 1 << 24


@dataclass(frozen=True)
class LanguageModel:
    """Trigram log probabilities and scripts per language, by descending amount of training text."""

    languages: list[str]
    log_probabilities: np.ndarray
    written_in: np.ndarray


@cache
def _build_alphabet() -> tuple[np.ndarray, np.ndarray]:
    """Map each code point to its lowercase letter or mark (otherwise a space) and to its script."""
    folded = folding_table()
    letters = np.where(folded < ord("a"), np.uint32(SPACE), folded)
    scripts = np.full(len(folded), OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPTS.values(), 1):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    scripts[~np.strings.isalpha(np.arange(len(folded), dtype=np.uint32).view("U1"))] = 0
    return letters, scripts


def _extract_trigrams(
    texts: pa.Array, alphabet: tuple
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the centered trigram hash and script of each code point, plus the text offsets."""
    points, offsets = code_points(texts)
    letters = np.pad(alphabet[0].take(points), 1, constant_values=SPACE)
    multiplier = np.uint32(0x9E3779B1)
    hashes = (
        (letters[:-2] * multiplier + letters[1:-1]) * multiplier + letters[2:]
    ) * multiplier
    return (
        (hashes >> 32 - TRIGRAM_BITS).astype(np.uint16),
        alphabet[1].take(points),
        offsets,
    )


def _count_features(batches: Batches, alphabet: tuple) -> Batches:
    """Yield the non-zero trigram and script counts per language for one partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in split_batches(batches, 1 << 20):
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            trigrams, scripts, _ = _extract_trigrams(texts, alphabet)
            counts = totals.setdefault(lang, np.zeros(NUM_COUNTERS, np.int64))
            counts[:NUM_TRIGRAM_BUCKETS] += np.bincount(
                trigrams[scripts > 0], minlength=NUM_TRIGRAM_BUCKETS
            )
            counts[NUM_TRIGRAM_BUCKETS:] += np.bincount(
                scripts, minlength=OTHER_SCRIPT + 1
            )
    for lang, counts in totals.items():
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero_idx)),
                "at": nonzero_idx,
                "n": counts[nonzero_idx],
            }
        )


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model on the full text of every row with non-null `text` and `lang`.

    Rows are not deduplicated. Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    examples = documents.select("text", F.col("lang").cast("string")).dropna()
    languages = [
        row.lang for row in examples.select("lang").distinct().take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    partial_counts = examples.mapInArrow(
        partial(_count_features, alphabet=_build_alphabet()),
        "lang string, at long, n long",
    )
    totals = partial_counts.groupBy("lang", "at").agg(F.sum("n").alias("n")).toArrow()
    languages.sort()
    counts = np.zeros((len(languages), NUM_COUNTERS))
    lang_idx = pc.index_in(totals["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[lang_idx, totals["at"].to_numpy()] = totals["n"].to_numpy()
    letter_counts = counts[:, :NUM_TRIGRAM_BUCKETS].sum(axis=1)
    order = np.argsort(-letter_counts, kind="stable")
    frequencies = counts[order] / np.maximum(letter_counts[order, None], 1)
    return LanguageModel(
        [languages[i] for i in order],
        np.log(frequencies[:, :NUM_TRIGRAM_BUCKETS] + SMOOTHING).astype(np.float32),
        frequencies[:, NUM_TRIGRAM_BUCKETS:] >= MIN_SCRIPT_SHARE,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Predict languages from each full text alone; return `doc_id`, `lang_pred`, `score`, `spans`.

    `spans` are (`start`, `end`, `lang`) with zero-based, end-exclusive code point offsets.
    `lang_pred` is the language whose spans cover the most letters; ties go to the one with more
    training text. `score` is its share of the letters times its probability on those letters.
    `switch_penalty` is in natural log probability units.

    Null texts and texts without letters get `und` with score 0, as does every text if the model is
    empty. A text written only in unsupported scripts gets the most common language with score 0.
    Returns one row per input row, regardless of id. Other columns are ignored, and empty input
    produces empty output.
    """
    sc = documents.sparkSession.sparkContext
    languages = model.languages
    broadcast_tables = sc.broadcast(
        (_build_alphabet(), model.log_probabilities, model.written_in)
    )

    def label_batches(batches: Batches) -> Batches:
        alphabet, *tables = broadcast_tables.value
        local_model = LanguageModel(languages, *tables) if languages else _empty_model()
        for batch in split_batches(batches, MAX_DECODE_CELLS // max(len(languages), 4)):
            labels = label_texts(batch["text"], local_model, switch_penalty, alphabet)
            yield pa.record_batch({"doc_id": batch["doc_id"], **labels})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        label_batches,
        """doc_id long, lang_pred string, score double,
        spans array<struct<start: long, end: long, lang: string>>""",
    )


def _empty_model() -> LanguageModel:
    log_probs = np.zeros((1, NUM_TRIGRAM_BUCKETS), np.float32)
    return LanguageModel(
        [UNDETERMINED], log_probs, np.zeros((1, OTHER_SCRIPT + 1), bool)
    )


def viterbi(scores: np.ndarray, word_counts: np.ndarray, penalty: float) -> np.ndarray:
    """Return each word's state on the best path, for concatenated texts of `word_counts` words.

    `scores` has a row per state and a column per word. Words are reordered by position, so that
    one vectorized step handles the first word of every text, the next step the second, and so on.
    """
    length_rank = np.argsort(np.argsort(-word_counts, kind="stable"))
    positions = concat_ranges(0, word_counts)
    offsets = counts_to_offsets(np.bincount(positions))
    trellis_idx = offsets[positions] + np.repeat(length_rank, word_counts)
    trellis = np.empty_like(scores)
    trellis[:, trellis_idx] = scores
    steps = list(zip(offsets[:-1].tolist(), np.diff(offsets).tolist()))
    previous = np.zeros((len(scores), len(word_counts)), scores.dtype)
    for start, num_texts in steps:
        current = trellis[:, start : start + num_texts]
        current += np.maximum(previous[:, :num_texts], -penalty)
        current -= np.maximum.reduce(current)
        previous = current
    # Backtrack: a word takes the next word's state unless that trails the best by over the penalty.
    best_state = trellis.argmax(axis=0).astype(np.uint8)
    keep_state = trellis >= -penalty
    keep_state[
        :, trellis_idx[counts_to_offsets(word_counts)[1:][word_counts > 0] - 1]
    ] = False
    backpointers = np.where(
        keep_state, np.arange(len(scores)).astype(np.uint8)[:, None], best_state
    )
    state = np.zeros(len(word_counts), np.intp)
    path = best_state.copy()
    columns = np.arange(len(best_state))
    for start, num_texts in reversed(steps):
        step_slice = slice(start, start + num_texts)
        path[step_slice] = state[:num_texts] = backpointers[
            state[:num_texts], columns[step_slice]
        ]
    return path[trellis_idx]


def _word_scores(
    model: LanguageModel,
    trigrams: np.ndarray,
    scripts: np.ndarray,
    run_starts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate languages, word scores relative to the best, and a supported-script mask."""
    is_word = scripts[run_starts] > 0
    word_scripts = scripts[run_starts[is_word]]
    candidates = np.union1d(
        0, np.flatnonzero(model.written_in[:, np.unique(word_scripts)].any(axis=1))
    )
    uses_script = model.written_in[candidates].take(word_scripts, axis=1)
    log_probs = model.log_probabilities[candidates]
    sums = np.stack(
        [np.add.reduceat(row.take(trigrams), run_starts)[is_word] for row in log_probs]
    )
    # Each letter is part of three trigrams, so their sum counts its evidence three times.
    scores = np.where(uses_script, sums / 3, -np.inf)
    is_supported = uses_script.any(axis=0)
    scores[:, ~is_supported] = 0
    return candidates, scores - scores.max(axis=0), is_supported


def label_texts(
    texts: pa.Array, model: LanguageModel, penalty: float, alphabet: tuple
) -> dict:
    """Compute the `identify_languages` columns for `texts`. A word is a run of a single script."""
    trigrams, scripts, offsets = _extract_trigrams(texts, alphabet)
    run_starts, run_lengths = find_runs(scripts)
    is_word = scripts[run_starts] > 0
    starts = run_starts[is_word]
    lengths = run_lengths[is_word]
    word_counts = np.diff(np.searchsorted(starts, offsets))
    candidates, scores, is_supported = _word_scores(
        model, trigrams, scripts, run_starts
    )
    row_idx = parent_indices(word_counts)
    path = viterbi(scores, word_counts, penalty)

    labels = pa.array([*(model.languages[i] for i in candidates), UNDETERMINED])
    cell_idx = row_idx * len(candidates) + path
    num_cells = len(texts) * len(candidates)
    letter_counts = np.bincount(cell_idx, lengths * is_supported, num_cells).reshape(
        len(texts), -1
    )
    best_lang = letter_counts.argmax(axis=1)
    matching_idx = np.flatnonzero(path == best_lang[row_idx])
    totals = np.stack(
        [
            np.bincount(row_idx[matching_idx], score[matching_idx], len(texts))
            for score in scores
        ]
    )
    confidence = 1 / np.exp(totals - totals[best_lang, np.arange(len(texts))]).sum(
        axis=0
    )
    coverage = letter_counts.max(axis=1) / np.maximum(
        np.bincount(row_idx, lengths, len(texts)), 1
    )
    first_word, words_per_span = find_runs(row_idx, path)
    last_word = first_word + words_per_span - 1
    text_starts = offsets[row_idx[first_word]]
    return {
        "lang_pred": labels.take(np.where(word_counts > 0, best_lang, len(candidates))),
        "score": coverage * confidence,
        "spans": build_struct_list_array(
            np.bincount(row_idx[first_word], minlength=len(texts)),
            start=starts[first_word] - text_starts,
            end=starts[last_word] + lengths[last_word] - text_starts,
            lang=labels.take(path[first_word]),
        ),
    }
