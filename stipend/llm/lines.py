"""Corpus-wide removal of exact and near-duplicate lines.

A line's normalized form is its letters and digits, lowercased, with every digit replaced by 0.
Each distinct form gets a SimHash of its character n-grams. By the pigeonhole principle,
fingerprints within the Hamming radius share a blocking key. Candidate pairs are verified by edit
similarity, and only the first occurrence in each connected component is kept.

Longer forms use wider n-grams, and fingerprints of different widths are not comparable. A form is
therefore also fingerprinted at the width of every shorter form that could be within its maximum
edit distance.

Candidate generation shuffles only hashes; a line's text is fetched only if it has a candidate
match. Forms are identified by a 64-bit hash.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipend.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    mix64,
    span_hashes,
    window_hashes,
)
from stipend.llm.batches import Batches, build_list_array, split_batches
from stipend.llm.corpus import join_annotations, deduplicate_by_id
from stipend.llm.edits import within_edit_distance
from stipend.llm.fingerprints import FINGERPRINT_BITS, hamming_distance, table_masks
from stipend.llm.linking import SimilarityJoin
from stipend.llm.parcels import BLOCK_SCHEMA, PairShuffler, assign_shards
from stipend.llm.text import NEWLINE, SPACE, code_points, folding_table
from stipend.llm.workspace import Workspace
from stipend.operators.joins import lookup_join
from stipend.sources.scratch import materialize, materialize_with_metrics

# The n-gram width starts at 2 and grows by one at each of these form lengths. With a fixed width,
# all long lines in a language would share most n-grams and get similar fingerprints.
NGRAM_LENGTH_THRESHOLDS = 3 ** np.arange(3, 13)

# An n-gram's vote on a bit is its hash times that bit's multiplier, masked and reinterpreted as a
# float. These weights span many orders of magnitude, so a few n-grams dominate each bit and an edit
# flips about half as many bits as with equal weights. Unrelated lines remain just as far apart.
VOTE_MULTIPLIERS = mix64(np.arange(1, FINGERPRINT_BITS + 1)).astype(np.uint32) | 1
FINITE_FLOAT_MASK = 0xBFFFFFFF

ENTRIES_PER_SHARD = 500_000
SMALL_BUCKET = 64
POSTING_COLUMNS = ["bucket", "group", "rank", "previous"]


def remove_repeated_lines(
    documents: DataFrame, radius: int = 4, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate similar lines, keeping each group's first occurrence by `doc_id` and line number.

    Two normalized forms match if they have fingerprints differing in at most `radius` of 64 bits
    and 1 - edit distance / longer length is at least `similarity`. Returns the input columns with
    `text` cleaned, plus `n_lines` and `n_removed`, which overwrite any columns with those names.

    Lines are split on line feeds. Lines with no letters or digits are always kept. A null text is
    unchanged and has zero lines. Null and duplicate ids are handled as in `deduplicate_by_id`, and
    empty input produces empty output.
    """
    unique_docs = deduplicate_by_id(documents)
    texts = unique_docs.select("doc_id", "text")
    broadcast_table = texts.sparkSession.sparkContext.broadcast(folding_table())

    def is_similar(left: str, right: str) -> bool:
        left = normalize_line(left, broadcast_table.value)
        right = normalize_line(right, broadcast_table.value)
        return within_edit_distance(
            left, right, int(_max_edit_distance(max(len(left), len(right)), similarity))
        )

    with Workspace(texts.sparkSession) as workspace:
        lines = workspace.save(line_fingerprints(texts, similarity))
        forms = workspace.save(
            lines.groupBy("form", "fingerprint", "narrower").agg(
                F.count("*").alias("copies"),
                F.min(F.struct("doc_id", "line")).alias("first"),
            )
        )
        all_fingerprints = F.explode(F.array_append("narrower", F.col("fingerprint")))
        form_fingerprints = forms.select(
            "form", "copies", "first", all_fingerprints.alias("fingerprint")
        )
        postings = workspace.save(_build_postings(form_fingerprints, radius))
        components = SimilarityJoin(
            workspace,
            workspace.save(_candidate_lines(texts, form_fingerprints, postings)),
            postings,
            lambda left, right: hamming_distance(left, right) <= radius,
            is_similar,
        ).components()
        return _drop_lines(
            unique_docs,
            materialize(_find_duplicate_lines(workspace, lines, forms, components)),
        )


def normalize_line(line: str, table: np.ndarray) -> str:
    """Normalize a line for comparison, using the lookup table from `folding_table`."""
    folded = table[np.frombuffer(line.encode("utf-32-le"), np.uint32)]
    return folded[folded != SPACE].tobytes().decode("utf-32-le")


def line_fingerprints(texts: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Fingerprint every line whose normalized form is non-empty.

    Returns `doc_id`, `line` (zero-based), `form` (the form's hash), `fingerprint` and `narrower`,
    the fingerprints at each smaller n-gram width that a form within `similarity` could use.
    """
    hash_lines = partial(_hash_lines, table=folding_table(), similarity=similarity)
    schema = "doc_id long, line int, form long, fingerprint long, narrower array<long>"
    return texts.mapInArrow(hash_lines, schema)


def _max_edit_distance(
    max_length: np.ndarray | int, similarity: float
) -> np.ndarray | float:
    """Return the maximum edit distance between matching forms, given the longer one's length."""
    return ((1 - similarity) * max_length + 1e-9) // 1


def _ngram_widths(lengths: np.ndarray) -> np.ndarray:
    return 2 + np.searchsorted(NGRAM_LENGTH_THRESHOLDS, lengths, "right")


def _weighted_majority_bits(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Reduce each non-empty run of hashes to 64 bits by a weighted majority vote on each bit."""
    hashes = hashes.astype(np.uint32)
    boundaries = np.stack([starts, starts + counts], axis=1).ravel()
    votes = np.empty_like(hashes)
    bits = np.empty((len(starts), FINGERPRINT_BITS), bool)
    for bit, multiplier in enumerate(VOTE_MULTIPLIERS):
        np.multiply(hashes, multiplier, out=votes)
        votes &= FINITE_FLOAT_MASK
        bits[:, bit] = np.add.reduceat(votes.view(np.float32), boundaries)[::2] > 0
    return np.packbits(bits, axis=1).view(np.int64).ravel()


def _simhashes(
    folded: np.ndarray, starts: np.ndarray, lengths: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Compute each form's SimHash from its n-grams, including the trailing newline."""
    fingerprints = np.empty(len(starts), np.int64)
    for width in np.unique(widths).tolist():
        mask = widths == width
        sizes = lengths[mask] + 1
        ngram_hashes = window_hashes(
            np.pad(folded.take(concat_ranges(starts[mask], sizes)), (0, 1)), width
        )
        fingerprints[mask] = _weighted_majority_bits(
            ngram_hashes, counts_to_offsets(sizes)[:-1], sizes - width + 1
        )
    return fingerprints


def _hash_lines(batches: Batches, table: np.ndarray, similarity: float) -> Batches:
    for batch in split_batches(batches):
        points, offsets = code_points(batch["text"])
        line_counts = np.diff(
            np.searchsorted(np.flatnonzero(points == NEWLINE), offsets)
        )
        folded = table.take(points)
        folded = folded.compress(folded != SPACE)
        ends = np.flatnonzero(folded == NEWLINE)
        lengths = np.diff(ends, prepend=-1) - 1
        nonempty_idx = np.flatnonzero(lengths)
        starts = (ends - lengths)[nonempty_idx]
        lengths = lengths[nonempty_idx]
        widths = _ngram_widths(lengths)
        num_narrower = widths - _ngram_widths(
            lengths - _max_edit_distance(lengths, similarity)
        )
        form_idx = parent_indices(num_narrower + 1)
        width_delta = concat_ranges(0, num_narrower + 1)
        fingerprints = _simhashes(
            folded, starts[form_idx], lengths[form_idx], widths[form_idx] - width_delta
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(
                    parent_indices(line_counts)[nonempty_idx]
                ),
                "line": concat_ranges(0, line_counts)[nonempty_idx].astype(np.int32),
                "form": span_hashes(folded, starts, starts + lengths).view(np.int64),
                "fingerprint": fingerprints[width_delta == 0],
                "narrower": build_list_array(
                    num_narrower, fingerprints[width_delta > 0]
                ),
            }
        )


def _build_postings(forms: DataFrame, radius: int) -> DataFrame:
    """Group forms by fingerprint and index each group by the blocking keys where it may match.

    Most postings are pruned early: those in a small bucket whose fingerprint has a single form and
    no neighbor within `radius`. Large buckets are passed through unfiltered.
    """
    count = forms.count()
    masks = np.array(table_masks(radius, count))
    num_shards = max(ceil(count * len(masks) / ENTRIES_PER_SHARD), 1)

    def compute_buckets(fingerprints: np.ndarray, table_ids: np.ndarray) -> np.ndarray:
        return mix64(mix64(fingerprints & masks[table_ids]) + table_ids.view(np.uint64))

    # Each fingerprint is shuffled with packed metadata: line count, multi-form flag and table id.
    shuffler = PairShuffler(
        num_shards,
        lambda fingerprints, metadata: assign_shards(
            compute_buckets(fingerprints, metadata % len(masks)), num_shards
        ),
    )

    def emit_fingerprints(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints, line_counts, is_shared = (
                np.tile(column, len(masks)) for column in batch.columns
            )
            table_ids = np.repeat(np.arange(len(masks)), len(batch))
            yield shuffler.send(
                fingerprints, (2 * line_counts + is_shared) * len(masks) + table_ids
            )

    def prune_postings(fingerprints: np.ndarray, metadata: np.ndarray) -> pa.Table:
        buckets = compute_buckets(fingerprints, metadata % len(masks))
        order = np.argsort(buckets)
        _, sizes = find_runs(buckets[order])
        line_counts, is_shared = np.divmod(metadata[order] // len(masks), 2)
        fingerprints = fingerprints[order].view(np.uint64)
        buckets = buckets[order].view(np.int64)
        keep_mask = (is_shared > 0) | np.repeat(sizes > SMALL_BUCKET, sizes)
        remaining = np.repeat(
            np.where(sizes > SMALL_BUCKET, 0, sizes), sizes
        ) - concat_ranges(1, sizes)
        idx = np.arange(len(fingerprints))
        for offset in range(1, SMALL_BUCKET):
            idx = idx[remaining[idx] >= offset]
            match_idx = idx[
                np.bitwise_count(fingerprints[idx] ^ fingerprints[idx + offset])
                <= radius
            ]
            keep_mask[match_idx] = keep_mask[match_idx + offset] = True
        group_ids = fingerprints[keep_mask].view(np.int64)
        table_ids = metadata[order[keep_mask]] % len(masks)
        previous_buckets = pa.array(
            compute_buckets(group_ids, table_ids - 1).view(np.int64),
            mask=table_ids == 0,
        )
        return pa.table(
            [buckets[keep_mask], group_ids, -line_counts[keep_mask], previous_buckets],
            POSTING_COLUMNS,
        )

    groups = forms.groupBy("fingerprint").agg(
        F.sum("copies"), (F.count("*") > 1).cast("long")
    )
    schema = ", ".join(f"{name} long" for name in POSTING_COLUMNS)
    postings = shuffler.deliver(
        groups.mapInArrow(emit_fingerprints, BLOCK_SCHEMA), prune_postings, schema
    )
    return postings.withColumn("traits", F.col("group"))


def _candidate_lines(
    texts: DataFrame, forms: DataFrame, postings: DataFrame
) -> DataFrame:
    """Build a node row per form and indexed fingerprint, with its first occurrence as payload."""
    indexed_fingerprints = postings.select(
        F.col("group").alias("fingerprint")
    ).distinct()
    candidates, metrics = materialize_with_metrics(
        lookup_join(forms, indexed_fingerprints, "fingerprint")
        .groupBy("first.doc_id")
        .agg(
            F.collect_list(F.struct("first.line", "form", "fingerprint")).alias(
                "wanted"
            )
        ),
        lines=F.sum(F.size("wanted")),
    )

    def extract_lines(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            payloads = []
            for text, doc_candidates in zip(
                batch["text"].to_pylist(), batch["wanted"].to_pylist()
            ):
                lines = text.split("\n")
                payloads += [lines[candidate["line"]] for candidate in doc_candidates]
            _, form, fingerprint = batch["wanted"].flatten().flatten()
            yield pa.record_batch(
                {"node": form, "group": fingerprint, "payload": payloads}
            )

    candidate_texts = join_annotations(texts, candidates, entries=metrics["lines"] or 0)
    return candidate_texts.mapInArrow(
        extract_lines, "node long, group long, payload string"
    )


def _find_duplicate_lines(
    workspace: Workspace, lines: DataFrame, forms: DataFrame, components: DataFrame
) -> DataFrame:
    """Return, per `doc_id`, the line numbers that are not their component's first occurrence."""
    duplicate_forms = workspace.save(
        lookup_join(forms, components.toDF("form", "component"), "form", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select("form", "first", F.coalesce("component", "form").alias("component"))
    )
    num_forms = duplicate_forms.count()
    first_by_component = duplicate_forms.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    first_by_form = lookup_join(
        duplicate_forms, first_by_component, "component", size=num_forms
    ).select("form", "keeper")
    duplicates = lookup_join(lines, first_by_form, "form", size=num_forms).filter(
        F.struct("doc_id", "line") != F.col("keeper")
    )
    return duplicates.groupBy("doc_id").agg(F.collect_list("line").alias("repeats"))


def _drop_lines(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    packed = documents.select("doc_id", F.struct("*").alias("row"))
    with_lines = join_annotations(packed, repeats, "left").withColumn(
        "lines", F.split("row.text", "\n")
    )
    line_count = F.array_size("lines")
    keep_idx = F.array_except(F.sequence(F.lit(0), line_count - 1), "repeats")
    cleaned_text = F.array_join(
        F.transform(keep_idx, lambda line: F.col("lines")[line]), "\n"
    )
    row = (
        F.col("row")
        .withField("text", F.coalesce(cleaned_text, "row.text"))
        .withField("n_lines", F.coalesce(line_count, F.lit(0)))
        .withField("n_removed", F.coalesce(F.array_size("repeats"), F.lit(0)))
    )
    return with_lines.select(row.alias("row")).select("row.*")
