"""Remove passages duplicated from earlier documents, using sharded Aho-Corasick automata.

1. Assign each word window an anchor (minimizer): the minimum hash of the shorter n-grams inside it.
   Equal windows have equal anchors, and adjacent windows usually share one, so finding recurring
   anchors shuffles only one row per segment (a run of windows with the same anchor).
2. Compare windows with recurring anchors by their full hashes. Merge consecutive windows that match
   the same earlier document into one confirmed passage, and extract its text from that document.
3. Send each shard of documents the passages it needs and compile them into a word-level automaton.
   Scan every document in the shard with that automaton and remove all matches.

Hashes only select the patterns for an automaton, so a collision never removes a word. Automaton
size does not grow with the corpus, and each document is scanned by at most one automaton.
"""

from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stipend.llm.arrays import (
    parent_indices,
    concat_ranges,
    find_runs,
    find_true_spans,
    window_hashes,
    window_minima,
)
from stipend.llm.batches import (
    Batches,
    flatten_list_array,
    build_list_array,
    split_batches,
    rebatch_by_key,
)
from stipend.llm.corpus import join_annotations, deduplicate_by_id
from stipend.llm.text import Words
from stipend.llm.workspace import Workspace
from stipend.operators.joins import lookup_join
from stipend.session import get_shuffle_partitions
from stipend.sources.scratch import materialize

# Anchor n-gram size as a fraction of the window. Longer n-grams recur less often by chance, but the
# anchor changes more often between adjacent windows.
ANCHOR_SHARE = 0.4

# Every group of a salted anchor emits its windows downstream, so tiny groups only add overhead.
MIN_GROUP_SIZE = 100

PASSAGE_COLUMNS = ["source_id", "source_start", "length"]
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))
CLEANED_SCHEMA = """doc_id long, n_words long, n_removed long,
    removed array<struct<start: long, length: long>>, text string"""


def remove_repeated_passages(
    documents: DataFrame, width: int = 50, segments_per_group: int = 10_000
) -> DataFrame:
    """Remove every run of `width` words that also appears in a document with a lower id.

    Returns one row per document with `doc_id`, `n_words`, `n_removed`, the `removed` spans (0-based
    word offsets) and the remaining `text`, with whitespace preserved. Matching uses the original
    input, and repeats confined to a single document are kept. To limit skew, an anchor with more
    segments than the per-task average or `segments_per_group` is salted across tasks, which does
    not affect the result.

    A null text stays null and has no words; texts shorter than `width` are unchanged. Null and
    duplicate ids are handled as in `deduplicate_by_id`. Other columns are ignored, and empty input
    produces empty output.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    candidates = _find_candidate_segments(texts, width, segments_per_group)
    doc_passages = _passages_by_document(
        texts, _find_repeated_passages(texts, candidates, width)
    )
    return join_annotations(texts, doc_passages, "left").mapInArrow(
        _scan_shards, CLEANED_SCHEMA
    )


def _extract_segments(batches: Batches, width: int) -> Batches:
    ngram_size = max(int(width * ANCHOR_SHARE), 1)
    for batch in split_batches(batches):
        words = Words(batch["text"])
        window_starts, counts = words.windows(width)
        anchors = window_minima(
            window_hashes(words.hashes(), ngram_size), width - ngram_size + 1
        )[window_starts]
        row = parent_indices(counts)
        run_starts, run_lengths = find_runs(row, anchors)
        yield pa.record_batch(
            {
                "anchor": anchors[run_starts].view(np.int64),
                "doc_id": batch["doc_id"].take(row[run_starts]),
                "start": window_starts[run_starts] - words.first[row[run_starts]],
                "windows": run_lengths,
            }
        )


def _find_candidate_segments(
    texts: DataFrame, width: int, group_size: int
) -> DataFrame:
    """Collect each document's segments that share an anchor with another, with their group keys."""
    with Workspace(texts.sparkSession) as workspace:
        schema = "anchor long, doc_id long, start long, windows long"
        segments = workspace.save(
            texts.mapInArrow(partial(_extract_segments, width=width), schema)
        )
        recurring = workspace.save(
            segments.groupBy("anchor")
            .agg(
                F.count("*").alias("crowd"),
                (F.min("doc_id") < F.max("doc_id")).alias("recurs"),
            )
            .filter("recurs")
        )
        total = recurring.agg(F.sum("crowd")).first()[0] or 0
        per_task = max(
            total // get_shuffle_partitions(texts.sparkSession), MIN_GROUP_SIZE
        )
        n_groups = F.ceil(F.col("crowd") / min(group_size, per_task)).alias("groups")
        recurring = recurring.select("anchor", n_groups)
        group_key = F.xxhash64(
            "anchor", F.pmod(F.xxhash64("doc_id"), F.col("groups"))
        ).alias("group")
        segment = F.struct(
            group_key, (F.col("groups") > 1).alias("split"), "start", "windows"
        )
        candidates = lookup_join(segments, recurring, "anchor").groupBy("doc_id")
        return materialize(candidates.agg(F.collect_list(segment).alias("stretches")))


def _hash_segments(batches: Batches, width: int) -> Batches:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        row, segments = flatten_list_array(batch["stretches"])
        group_key, is_salted, start, n_windows = segments.flatten()
        window_starts = concat_ranges(
            words.first[row] + start.to_numpy(), n_windows.to_numpy()
        )
        hashes = window_hashes(words.hashes(), width)[window_starts].view(np.int64)
        yield pa.record_batch(
            [
                group_key,
                is_salted,
                batch["doc_id"].take(row),
                start,
                build_list_array(n_windows.to_numpy(), hashes),
            ],
            ["group", "split", "doc_id", "start", "hashes"],
        )


def _find_first_occurrences(batches: Batches) -> Batches:
    """Map runs of windows to their first occurrence in the group, if it is in another document.

    For a salted anchor, the first occurrence in a group may not be the global first. Each
    occurrence in that document is emitted as its own row for later resolution, flagged as `open`
    and with its hash as the `meeting` partition key.
    """
    for batch in rebatch_by_key(batches, "group"):
        row, hashes = flatten_list_array(batch["hashes"])
        hashes = hashes.to_numpy()
        doc_ids = batch["doc_id"].to_numpy()[row]
        start = concat_ranges(batch["start"].to_numpy(), np.bincount(row))
        window_keys = hashes ^ batch["group"].to_numpy()[row]
        _, first_indices, inverse = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        source = first_indices[inverse]
        repeats = np.flatnonzero(doc_ids[source] < doc_ids)
        rank = np.arange(len(repeats))
        origin = source[repeats]
        run_starts, run_lengths = find_runs(
            row[repeats], repeats - rank, doc_ids[origin], start[origin] - rank
        )
        is_salted = batch["split"].to_numpy(zero_copy_only=False)[row]
        unresolved = np.flatnonzero(is_salted & (doc_ids[source] == doc_ids))
        output_indices = np.concatenate([repeats[run_starts], unresolved])
        is_unresolved = np.arange(len(output_indices)) >= len(run_starts)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[output_indices],
                "start": start[output_indices],
                "windows": np.concatenate([run_lengths, np.ones_like(unresolved)]),
                "source_id": doc_ids[source[output_indices]],
                "source_start": start[source[output_indices]],
                "open": is_unresolved,
                "meeting": np.where(
                    is_unresolved, hashes[output_indices], doc_ids[output_indices]
                ),
            }
        )


def _find_repeated_passages(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Return the distinct earlier passages (`PASSAGE_COLUMNS`) that each `doc_id` repeats."""
    hashed = join_annotations(texts, candidates).mapInArrow(
        partial(_hash_segments, width=width),
        "group long, split boolean, doc_id long, start long, hashes array<long>",
    )
    occurrences = (
        hashed.repartition("group")
        .sortWithinPartitions("group", "doc_id", "start")
        .mapInArrow(
            _find_first_occurrences,
            """doc_id long, start long, windows long, source_id long, source_start long,
            open boolean, meeting long""",
        )
    )
    # Skew is limited: however many documents contain a window, it is unresolved (`open`) in only
    # one document per group of its anchor.
    source = F.struct("source_id", "source_start")
    earliest_source = F.min(source).over(Window.partitionBy("open", "meeting"))
    repeats = (
        occurrences.withColumn(
            "source", F.when(F.col("open"), earliest_source).otherwise(source)
        )
        .select("doc_id", "start", "windows", "source.*")
        .filter("source_id < doc_id")
        .withColumn("shift", F.col("start") - F.col("source_start"))
        .repartition("doc_id")
    )
    alignment_window = Window.partitionBy("doc_id", "source_id", "shift").orderBy(
        "start"
    )
    island_key = (
        F.col("start") + F.col("windows") - F.sum("windows").over(alignment_window)
    )
    return (
        repeats.withColumn("skipped", island_key)
        .groupBy("doc_id", "source_id", "shift", "skipped")
        .agg(
            F.min("source_start").alias("source_start"),
            (F.sum("windows") + width - 1).alias("length"),
        )
        .select("doc_id", *PASSAGE_COLUMNS)
        .distinct()
    )


def _extract_passages(batches: Batches, rows_per_batch: int = 1000) -> Batches:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        row, requests = flatten_list_array(batch["wanted"])
        first_word = words.first[row] + requests.field("source_start").to_numpy()
        last_word = first_word + requests.field("length").to_numpy() - 1
        for offset in range(0, len(row), rows_per_batch):
            chunk = slice(offset, offset + rows_per_batch)
            spans = zip(words.starts[first_word[chunk]], words.ends[last_word[chunk]])
            passages = pa.array(
                [words.data[start:end].tobytes() for start, end in spans], pa.binary()
            )
            yield pa.RecordBatch.from_struct_array(requests[chunk]).append_column(
                "passage", passages.view(pa.string())
            )


def _passages_by_document(texts: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Collect the text and source id of the confirmed passages for each `doc_id`.

    Each passage is extracted once and replicated to every salt that references it, so the join for
    a hot key (say, a passage in a third of the corpus) is spread across all tasks.
    """
    n_salts = get_shuffle_partitions(texts.sparkSession)
    salted = confirmed.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(n_salts)))
    requests = (
        salted.groupBy(*PASSAGE_COLUMNS)
        .agg(F.collect_set("salt").alias("salts"))
        .groupBy(F.col("source_id").alias("doc_id"))
        .agg(F.collect_list(F.struct(*PASSAGE_COLUMNS, "salts")).alias("wanted"))
    )
    passages = join_annotations(texts, requests).mapInArrow(
        _extract_passages,
        "source_id long, source_start long, length long, salts array<long>, passage string",
    )
    replicated = passages.select(
        *PASSAGE_COLUMNS, F.explode("salts").alias("salt"), "passage"
    )
    return (
        salted.join(replicated.hint("merge"), [*PASSAGE_COLUMNS, "salt"])
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("source_id", "passage")).alias("passages"))
    )


def _build_automaton(
    patterns: list[tuple[int, ...]], source_ids: list[int]
) -> ahocorasick.Automaton:
    """Build an automaton that reports the lowest source id and the length of each match."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for source_id, pattern in sorted(set(zip(source_ids, patterns)), reverse=True):
        automaton.add_word(pattern, (source_id, len(pattern)))
    automaton.make_automaton()
    return automaton


def _remove_spans(
    words: Words, row: int, starts: np.ndarray, ends: np.ndarray
) -> bytes:
    """Return the text at `row` with the given word spans removed."""
    first_word = words.first[row]
    keep_starts = [words.byte_bounds[row], *words.ends[first_word + ends - 1]]
    keep_ends = [*words.starts[first_word + starts], words.byte_bounds[row + 1] - 1]
    return b"".join(words.data[start:end] for start, end in zip(keep_starts, keep_ends))


def _scan_shards(batches: Batches) -> Batches:
    for shard in split_batches(batches):
        source_ids, passages = shard["passages"].flatten().flatten()
        words = Words(pa.concat_arrays([shard["text"], passages]))
        word_ids = [
            tuple(ids.tolist()) for ids in np.split(words.numbers(), words.first[1:])
        ]
        automaton = _build_automaton(word_ids[len(shard) :], source_ids.to_pylist())
        removed_counts = []
        removed_spans = []
        cleaned_texts = []
        for row, doc_id in enumerate(shard["doc_id"].to_pylist()):
            is_duplicate = np.zeros(words.counts[row], bool)
            for last_word, (source_id, length) in (
                automaton.iter(word_ids[row]) if len(automaton) else ()
            ):
                if source_id < doc_id:
                    is_duplicate[last_word - length + 1 : last_word + 1] = True
            starts, ends = find_true_spans(is_duplicate)
            removed_counts.append(np.count_nonzero(is_duplicate))
            removed_spans.append(list(zip(starts, ends - starts)))
            cleaned_texts.append(
                _remove_spans(words, row, starts, ends)
                if shard["text"][row].is_valid
                else None
            )
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"],
                "n_words": words.counts[: len(shard)],
                "n_removed": pa.array(removed_counts, pa.int64()),
                "removed": pa.array(removed_spans, SPANS_TYPE),
                "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            }
        )
