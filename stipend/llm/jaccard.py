"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

The grouping follows Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins" (2012).

1. Compute the document frequency of each shingle and sort each set rarest first. Shingles unique
   to one document are counted but not stored, which prunes most documents from the join.
2. Two sets can reach the threshold only if their prefixes in that order overlap. Documents with
   the same set size and prefix form one group, which is indexed once.
3. Apply length and positional filters to pairs of groups, expand them to their members and verify
   on the full sets. `jaccard_join` returns every link, while `jaccard_components` skips links
   between documents that are already connected (see `linking`).

Shingles are compared by 56-bit hashes. A collision can affect a similarity only if it occurs
within the two sets being compared.
"""

from fractions import Fraction
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stipend.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    window_hashes,
)
from stipend.llm.batches import Batches, build_list_array, split_batches
from stipend.llm.corpus import join_annotations, deduplicate_by_id
from stipend.llm.linking import SimilarityJoin
from stipend.llm.parcels import BLOCK_SCHEMA, PairShuffler, assign_shards
from stipend.llm.text import Words
from stipend.llm.workspace import Workspace
from stipend.operators.joins import lookup_join
from stipend.sources.scratch import materialize

HASH_BITS = 56

# Bytes of text per shard. Sizes both the shuffle batches and the shards used to count shingles.
SHARD_BYTES = 1 << 22


class JoinResult(NamedTuple):
    """Two documents are linked if and only if `links` has a row for their classes in `members`."""

    members: DataFrame
    links: DataFrame


def jaccard_components(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least `threshold`.

    Each document is represented by its distinct shingles of `width` words, with A-Z lowercased; a
    shorter text is a single shingle. Returns one row per document with `doc_id`, `n_shingles` and
    `component_id`, the lowest id in its component, including its own.

    Null, empty or blank texts have no shingles and no links. Null and duplicate ids are handled as
    in `deduplicate_by_id`, other columns are ignored, and empty input produces empty output.
    """
    with Workspace(documents.sparkSession) as workspace:
        classes = _EquivalenceClasses(workspace, documents, width, threshold)
        assignments = classes.per_document(classes.join.components())
        component = F.coalesce("component", "class_id").alias("component_id")
        return materialize(assignments.select("doc_id", "n_shingles", component))


def jaccard_join(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> JoinResult:
    """Return all links underlying `jaccard_components`, without enumerating pairs of duplicates.

    An equivalence class holds exact duplicates and near-duplicates that differ only in shingles
    unique to one document. `members` has one row per document with `doc_id`, `n_shingles`,
    `class_id` (the lowest id in its class) and `n_links`, the number of other documents linked to
    it. `links` has `class_id` <= `other_class_id` and the `similarity` of their members; a class
    with multiple members has a self-link.

    The cost grows with the number of links, so use `jaccard_components` for deduplication.
    Edge cases are handled as in that function.
    """
    with Workspace(documents.sparkSession) as workspace:
        classes = _EquivalenceClasses(workspace, documents, width, threshold)
        self_pairs = classes.twins.filter("members > 1").select("node", "node")
        links = classes.join.verified(
            classes.join.candidates().union(self_pairs), similarity=_jaccard
        )
        symmetric_links = links.selectExpr("a AS own", "b AS node").union(
            links.filter("a != b").select("b", "a")
        )
        neighbor_count = F.col("members") - (F.col("own") == F.col("node")).cast("long")
        degrees = (
            lookup_join(
                symmetric_links,
                classes.twins.select("node", "members"),
                "node",
                size=classes.count,
            )
            .groupBy(F.col("own").alias("node"))
            .agg(F.sum(neighbor_count).alias("n_links"))
        )
        members = classes.per_document(degrees).fillna({"n_links": 0})
        return JoinResult(
            materialize(members.select("doc_id", "n_shingles", "class_id", "n_links")),
            materialize(links.toDF("class_id", "other_class_id", "similarity")),
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id document of each `jaccard_components` component, with all its columns."""
    unique_docs = deduplicate_by_id(documents)
    duplicates = jaccard_components(unique_docs, width, threshold).filter(
        "doc_id != component_id"
    )
    return join_annotations(
        unique_docs, duplicates.select("doc_id"), "left_anti", duplicates.count()
    )


class _EquivalenceClasses:
    """Holds the shingle `sets`, their equivalence classes (`twins`), and the class-level `join`.

    `count` is the number of classes.
    """

    def __init__(
        self, workspace: Workspace, documents: DataFrame, width: int, threshold: float
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        texts = deduplicate_by_id(documents.select("doc_id", "text"))
        self.sets = workspace.save(
            _assign_groups(
                _build_shingle_sets(texts, width, exact_threshold), exact_threshold
            )
        )
        joinable = self.sets.filter(F.col("group").isNotNull())
        self.twins = workspace.save(
            joinable.groupBy("group", "twin").agg(
                F.min("doc_id").alias("node"), F.count("*").alias("members")
            )
        )
        self.count = self.twins.count()
        representative_ids = self.twins.select(F.col("node").alias("doc_id"))
        nodes = workspace.save(
            join_annotations(joinable, representative_ids, entries=self.count)
        )
        self.join = SimilarityJoin(
            workspace,
            nodes.select(
                F.col("doc_id").alias("node"), "group", F.col("tokens").alias("payload")
            ),
            workspace.save(_build_postings(nodes)),
            partial(_passes_positional_filter, threshold=exact_threshold),
            partial(_is_similar, threshold=exact_threshold),
        )

    def per_document(self, per_node: DataFrame) -> DataFrame:
        """Return each document's `n_shingles` and `class_id`, joined to its class's `per_node` row."""
        class_lookup = lookup_join(
            self.twins, per_node, "node", "left", size=self.count
        )
        sets = self.sets.select(
            "doc_id", F.col("size").alias("n_shingles"), "group", "twin"
        )
        assignments = lookup_join(
            sets, class_lookup, ["group", "twin"], "left", size=self.count
        )
        return assignments.withColumn("class_id", F.coalesce("node", "doc_id"))


def _meets_threshold(
    overlap: Column | int, total_size: Column | int, threshold: Fraction
) -> Column | bool:
    """Check the Jaccard threshold, given two sets' intersection size and the sum of their sizes."""
    return threshold.denominator * overlap >= threshold.numerator * (
        total_size - overlap
    )


def _entries(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays pairing each doc id with its distinct shingle hashes and `~size`."""
    words = Words(pc.ascii_lower(batch["text"]))
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(
        np.append(word_hashes, np.zeros(width, np.uint64)), width
    )
    is_short = (words.counts > 0) & (words.counts < width)
    for start, count in zip(
        words.first[is_short].tolist(), words.counts[is_short].tolist()
    ):
        shingle_hashes[start] = window_hashes(
            word_hashes[start : start + count], count
        )[0]
    counts = np.maximum(words.counts - width + 1, is_short)
    hashes = (
        shingle_hashes[concat_ranges(words.first, counts)] >> np.uint64(64 - HASH_BITS)
    ).view(np.int64)
    for doc_hashes in np.split(hashes, counts_to_offsets(counts)[1:-1]):
        doc_hashes.sort()
    row_idx = parent_indices(counts)
    distinct_idx, _ = find_runs(row_idx, hashes)
    doc_ids = batch["doc_id"].to_numpy()
    sizes = np.bincount(row_idx[distinct_idx], minlength=len(batch))
    return np.append(doc_ids[row_idx[distinct_idx]], doc_ids), np.append(
        hashes[distinct_idx], ~sizes
    )


def _build_shingle_sets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each document's set `size`, `shared` shingle count and shared `prefix` tokens.

    A token packs a shingle's log document frequency into the high bits and its hash into the low
    bits, so tokens sort rarest first. The set size is encoded as the negative token `~size`.
    `tokens` holds all tokens as bytes, or is null if the prefix contains no shared shingle.
    """
    num_shards = ceil(
        (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / SHARD_BYTES
    )
    doc_shuffler = PairShuffler(
        num_shards, lambda doc_ids, _: assign_shards(doc_ids, num_shards)
    )
    # Range-partition the hashes so that each shard's share leading bytes and compress well.
    range_size = -(-(2**HASH_BITS) // num_shards)
    shingle_shuffler = PairShuffler(
        num_shards,
        lambda doc_ids, hashes: np.where(
            hashes < 0, assign_shards(doc_ids, num_shards), hashes // range_size
        ),
    )

    def emit_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches, SHARD_BYTES):
            entries = zip(*(_entries(chunk, width) for chunk in split_batches([batch])))
            yield shingle_shuffler.send(*map(np.concatenate, entries))

    def count_shingles(doc_ids: np.ndarray, hashes: np.ndarray) -> pa.Table:
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        keep_idx = np.flatnonzero((counts[inverse] > 1) | (hashes < 0))
        keep_idx = keep_idx[np.argsort(doc_ids[keep_idx])]
        log_doc_freq = (3 * np.log2(counts[inverse[keep_idx]])).astype(np.int64)
        return pa.table(
            doc_shuffler.send(
                doc_ids[keep_idx], log_doc_freq << HASH_BITS | hashes[keep_idx]
            )
        )

    def collect_sets(doc_ids: np.ndarray, tokens: np.ndarray) -> pa.Table:
        order = np.argsort(doc_ids)
        starts, counts = find_runs(doc_ids[order])
        tokens = tokens[order]
        sets = np.split(tokens, starts[1:])
        for token_set in sets:
            token_set.sort()
        sizes, shared_counts = ~tokens[starts], counts - 1
        min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        prefix_lengths = np.where(
            sizes > 0, np.maximum(shared_counts - min_overlap + 1, 0), 0
        )
        serialized = [
            token_set.tobytes() if length else None
            for token_set, length in zip(sets, prefix_lengths)
        ]
        return pa.table(
            {
                "doc_id": doc_ids[order[starts]],
                "size": sizes,
                "shared": shared_counts,
                "prefix": build_list_array(
                    prefix_lengths, tokens[concat_ranges(starts + 1, prefix_lengths)]
                ),
                "tokens": pa.array(serialized, pa.binary()),
            }
        )

    token_blocks = shingle_shuffler.deliver(
        texts.mapInArrow(emit_shingles, BLOCK_SCHEMA), count_shingles, BLOCK_SCHEMA
    )
    schema = "doc_id long, size long, shared long, prefix array<long>, tokens binary"
    return doc_shuffler.deliver(token_blocks, collect_sets, schema)


def _assign_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add a `group` key to each joinable set, and a `twin` key for its class within that group.

    Sets in a class have the same size and the same shared shingles, with enough overlap to match
    each other. They are equally similar to any other set, so one can represent the whole class.
    """
    self_similar = _meets_threshold(F.col("shared"), 2 * F.col("size"), threshold)
    return sets.withColumns(
        {
            "group": F.when(F.col("tokens").isNotNull(), F.xxhash64("size", "prefix")),
            "twin": F.when(self_similar, F.xxhash64("tokens")).otherwise(
                F.col("doc_id")
            ),
        }
    )


def _build_postings(sets: DataFrame) -> DataFrame:
    """Index each group by its prefix tokens, with the token count from that position onward."""
    groups = sets.select("group", "size", "shared", "prefix").distinct()
    tokens = groups.select("*", F.posexplode("prefix").alias("at", "bucket"))
    remaining = (F.col("shared") - F.col("at")).alias("rest")
    return tokens.select(
        "bucket",
        "group",
        (F.col("size") - remaining).alias("rank"),
        F.struct("size", remaining).alias("traits"),
        F.get("prefix", F.col("at") - 1).alias("previous"),
    )


def _passes_positional_filter(
    one: Column, other: Column, threshold: Fraction
) -> Column:
    """Check whether two sets could meet the threshold if this were their first common token."""
    return _meets_threshold(
        F.least(one["rest"], other["rest"]), one["size"] + other["size"], threshold
    )


def _overlap(one: bytes, other: bytes) -> tuple[int, int]:
    """Return the intersection size of two serialized shingle sets and the sum of their sizes."""
    left = np.frombuffer(one, np.int64)
    right = np.frombuffer(other, np.int64)
    candidates = right.take(np.searchsorted(right, left[1:]), mode="clip")
    return int(np.sum(candidates == left[1:])), int(~left[0] + ~right[0])


def _is_similar(one: bytes, other: bytes, threshold: Fraction) -> bool:
    return _meets_threshold(*_overlap(one, other), threshold)


def _jaccard(one: bytes, other: bytes) -> float:
    overlap, total_size = _overlap(one, other)
    return overlap / (total_size - overlap)
