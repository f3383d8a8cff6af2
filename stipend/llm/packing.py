"""Pack tokenized documents into training sequences using Karmarkar-Karp multiway differencing.

`tokenize_and_split` produces pieces, `pack_pieces` assigns each a sequence and offset, and
`assemble_sequences` concatenates the token ids. The packing step needs only lengths, so the token
ids can bypass it.
"""

import heapq
from functools import partial
from itertools import chain, zip_longest
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stipend.llm.arrays import counts_to_offsets, parent_indices, concat_ranges
from stipend.llm.batches import Batches, split_batches
from stipend.llm.tokens import Encoder
from stipend.operators.ordering import add_row_numbers
from stipend.sources.scratch import materialize

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
TOKEN_ID_BYTES = 4

# Larger encoding batches contain a higher proportion of duplicate words.
ENCODE_BATCH_BYTES = 1 << 21


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split those longer than `capacity` tokens.

    Long documents are split every `capacity` tokens, and again at the last multiple of an eighth
    of `capacity`. The resulting short tails fill the gaps between whole documents during packing.

    Returns one row per piece, with `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens` and `ids` (little-endian uint32). `tokenizer_file` is a JSON file in the
    `tokenizers` library's format, and only needs to exist on the driver.

    Null or empty text produces only `end_id`. Rows are not deduplicated, since a mix repeats
    documents intentionally, and null ids are preserved. Other columns are ignored, and empty input
    produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    sc = documents.sparkSession.sparkContext
    definition = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    tokenize = partial(
        _tokenize_and_split_batches,
        definition=definition,
        capacity=capacity,
        end_id=end_id,
    )
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, PIECE_SCHEMA
    )


def _tokenize_and_split_batches(
    batches: Batches, definition: Broadcast, capacity: int, end_id: int
) -> Batches:
    encoder = None
    for batch in split_batches(batches, ENCODE_BATCH_BYTES):
        encoder = encoder or Encoder(definition.value)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        token_counts = np.diff(offsets) + 1
        offsets = counts_to_offsets(token_counts)
        window_counts = -(-token_counts // capacity)
        window_starts = (
            offsets[parent_indices(window_counts)]
            + concat_ranges(0, window_counts) * capacity
        )
        tail_starts = (offsets[1:] - token_counts % max(capacity // 8, 1))[
            token_counts > capacity
        ]
        split_points = np.unique(np.concatenate([offsets, window_starts, tail_starts]))
        row_indices = np.searchsorted(offsets, split_points[:-1], "right") - 1
        starts = split_points[:-1] - offsets[row_indices]
        lengths = np.diff(split_points)
        buffers = [None, pa.py_buffer(split_points * TOKEN_ID_BYTES), pa.py_buffer(ids)]
        serialized_ids = pa.Array.from_buffers(
            pa.large_binary(), len(row_indices), buffers
        ).cast(pa.binary())
        yield pa.record_batch(
            [
                batch["doc_id"].take(row_indices),
                starts,
                lengths,
                token_counts[row_indices],
                serialized_ids,
            ],
            ["doc_id", "start", "length", "doc_tokens", "ids"],
        )


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, pool_size: int = 4096
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, packing contiguously from offset 0.

    Pieces are ordered by hash and grouped into fixed-size pools of `pool_size`, regardless of
    duplicates, and each pool is packed by `pack_windows`. The result is independent of input
    partitioning. Sequence ids are not consecutive. Existing `sequence_id` and `offset` columns are
    replaced, and all others are preserved. A piece longer than `capacity` raises an error.
    """
    input_df = pieces.drop("sequence_id", "offset")
    # Row numbering scans its input twice, so materialize to avoid repeating costly tokenization.
    hashed = materialize(
        input_df.select(
            F.xxhash64("doc_id", "start").alias("draw"), F.struct("*").alias("piece")
        )
    )
    numbered = add_row_numbers(hashed, ["draw", "piece"], "number", start=0).select(
        F.expr(f"number DIV {pool_size}").alias("pool"), "number", "piece"
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("number")
        pool_pieces = pool["piece"].combine_chunks()
        lengths = pool_pieces.field("length").to_numpy()
        windows = pack_windows(lengths.tolist(), capacity)
        order = np.array(list(chain(*windows)))
        counts = np.array(list(map(len, windows)))
        window_indices = parent_indices(counts)
        offsets = counts_to_offsets(lengths[order])
        return pa.table(
            {
                "piece": pool_pieces.take(order),
                "sequence_id": pool["number"][0].as_py() + window_indices,
                "offset": offsets[:-1]
                - offsets[counts_to_offsets(counts)[window_indices]],
            }
        )

    schema = numbered.select("piece").schema.toNullable()
    schema = schema.add("sequence_id", "long").add("offset", "long")
    packed = numbered.groupBy("pool").applyInArrow(pack_pool, schema)
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with unpadded `ids` and per-piece `doc_ids` and `lengths`."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def pack_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bin-pack `lengths` into balanced windows of at most `capacity` and return their indices.

    Starts from the lower bound on the number of windows. If any window overflows after
    differencing, adds enough windows to hold the total overflow and retries.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    full_windows = [
        [index] for index, length in enumerate(lengths) if length == capacity
    ]
    remaining = {
        index: length for index, length in enumerate(lengths) if length < capacity
    }
    num_windows = max(ceil(sum(remaining.values()) / capacity), 1)
    while remaining:
        windows = _partition_by_differencing(remaining, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return full_windows + [indices for _, indices in windows]
        num_windows += ceil(overflow / capacity)
    return full_windows


def _partition_by_differencing(
    lengths: dict[int, int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition items into at most `num_windows` (load, indices) windows by largest differencing.

    Each item starts as its own partial partition. The two partitions with the largest spread
    between maximum and minimum load are merged, pairing the fullest windows of one with the
    emptiest of the other, until one remains. Each partition is a heap of its non-empty windows, so
    the cost of a merge scales with the size of the smaller partition.
    """
    partitions = [
        (-size, index, size, [(size, [index])]) for index, size in lengths.items()
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_load, windows = heapq.heappop(partitions)
        _, _, other_max_load, other_windows = heapq.heappop(partitions)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        least_loaded = [
            heapq.heappop(windows)
            for _ in range(len(windows) + len(other_windows) - num_windows)
        ]
        max_load = max(max_load, other_max_load)
        for left, right in zip_longest(
            sorted(other_windows), reversed(least_loaded), fillvalue=(0, [])
        ):
            heapq.heappush(windows, (left[0] + right[0], left[1] + right[1]))
            max_load = max(max_load, left[0] + right[0])
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(
            partitions, (min_load - max_load, partition_id, max_load, windows)
        )
    return partitions[0][3]
