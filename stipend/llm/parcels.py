"""Shuffle large numbers of integer pairs as packed binary blocks.

With one row per shingle, Spark's per-row overhead would exceed the cost of the data itself.
Instead, each task packs its pairs into one block per shard, and Spark groups the blocks.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stipend.llm.arrays import find_runs, mix64

BLOCK_SCHEMA = "shard long, parcel binary"

# Above this many shards, blocks would be tiny, so pairs are shuffled in multiple stages.
FAN_OUT = 1 << 14


@dataclass(frozen=True)
class PairShuffler:
    """Shuffles pairs of 64-bit integers across `shards`, using `address` as the partitioner."""

    shards: int
    address: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def send(
        self, first: np.ndarray, second: np.ndarray, stage: int = 0
    ) -> pa.RecordBatch:
        """Pack the pairs into `BLOCK_SCHEMA` rows for one shuffle stage."""
        range_width = self._spreads()[stage]
        # Any intermediate shard in the target range works, but a retried task must pick the same one.
        shard_offset = TaskContext.get().partitionId() % range_width
        return pack_pairs(
            self.address(first, second) // range_width * range_width + shard_offset,
            first,
            second,
        )

    def deliver(
        self,
        blocks: DataFrame,
        process_shard: Callable[[np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle `blocks` and apply `process_shard` to each shard's pairs, returning `schema` rows."""

        def make_forwarder(stage: int) -> Callable[[pa.Table], pa.Table]:
            return lambda shard: pa.table(self.send(*unpack_pairs(shard), stage + 1))

        for stage in range(len(self._spreads()) - 1):
            blocks = blocks.groupBy("shard").applyInArrow(
                make_forwarder(stage), BLOCK_SCHEMA
            )
        return blocks.groupBy("shard").applyInArrow(
            lambda shard: process_shard(*unpack_pairs(shard)), schema
        )

    def _spreads(self) -> list[int]:
        """Return the width of the shard range that each stage routes a pair into."""
        num_stages = max(ceil(log(self.shards, FAN_OUT)), 1)
        return [
            ceil(self.shards ** (1 / num_stages)) ** remaining
            for remaining in reversed(range(num_stages))
        ]


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Hash each key to a uniformly distributed shard id."""
    return (mix64(keys) % np.uint64(num_shards)).view(np.int64)


def pack_pairs(
    shard_ids: np.ndarray, first: np.ndarray, second: np.ndarray
) -> pa.RecordBatch:
    """Serialize the pairs into one row per shard.

    Bytes of equal significance are stored contiguously, so that shuffle compression is effective
    on the byte planes that rarely vary.
    """
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    pair_bytes = np.stack([first[order], second[order]], axis=1).view(np.uint8)
    starts, counts = find_runs(shard_ids[order])
    packed = [
        pair_bytes[start : start + count].T.tobytes()
        for start, count in zip(starts, counts)
    ]
    blocks = pa.array(packed, pa.binary())
    return pa.record_batch({"shard": shard_ids[order[starts]], "parcel": blocks})


def unpack_pairs(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a shard's blocks into arrays of the pairs' first and second values."""
    blocks = shard["parcel"].to_pylist()
    byte_planes = np.hstack(
        [np.frombuffer(block, np.uint8).reshape(16, -1) for block in blocks]
    )
    first, second = (
        half.T.copy().view(np.int64).ravel()
        for half in (byte_planes[:8], byte_planes[8:])
    )
    return first, second
