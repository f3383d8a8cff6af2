"""Split and build Arrow record batches to keep task memory usage bounded."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stipend.llm.arrays import counts_to_offsets, find_runs

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays use tens of bytes per byte of text. At this size they fit in the CPU cache.
MAX_BATCH_BYTES = 1 << 18


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = MAX_BATCH_BYTES
) -> Batches:
    """Split batches on row boundaries into slices with about `target_bytes` bytes of `text`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, count in zip(*find_runs(np.cumsum(sizes) // target_bytes)):
            yield batch.slice(start, count)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input that is sorted by `key` so that no key spans two batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_runs(batch[key].to_numpy())[0][-1]
        if last_group_start or (buffer and buffer[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def build_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array in which row i contains the next `counts[i]` elements of `values`."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def build_struct_list_array(
    counts: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list array of structs from `fields`, grouped into rows as in `build_list_array`."""
    return build_list_array(
        counts, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def flatten_list_array(column: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the parent row indices and the flattened elements of a list column."""
    counts = pc.list_value_length(column).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(column)), counts), column.flatten()
