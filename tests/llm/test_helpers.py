"""The array, batch and string helpers that tasks use, against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stipend.llm.arrays import window_hashes, window_minima
from stipend.llm.batches import split_batches, rebatch_by_key
from stipend.llm.edits import edit_distance, within_edit_distance
from stipend.llm.parcels import pack_pairs, unpack_pairs
from stipend.llm.text import Words
from tests.llm.support import split_words

thorough_settings = settings(max_examples=300)
TEXTS = st.lists(st.none() | st.text("ab\0é \n\t\u00a0", max_size=40), min_size=1)
LONGS = st.integers(-(2**63), 2**63 - 1)


def same_equivalence_classes(one: list, other: list) -> bool:
    return len(set(one)) == len(set(other)) == len(set(zip(one, other, strict=True)))


def reference_edit_distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for down, char in enumerate(one, 1):
        above, row = row, [down]
        for across, facing in enumerate(other):
            row.append(
                min(
                    above[across] + (char != facing), above[across + 1] + 1, row[-1] + 1
                )
            )
    return row[-1]


@thorough_settings
@given(TEXTS)
def test_words_are_those_of_the_pattern(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert same_equivalence_classes(expected, words.hashes().tolist())
    assert same_equivalence_classes(expected, words.numbers().tolist())


@thorough_settings
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 13))
def test_windows_equal_slices_of_a_list(values, width):
    windows = [tuple(values[at : at + width]) for at in range(len(values) - width + 1)]
    assert same_equivalence_classes(
        windows, window_hashes(np.array(values), width).tolist()
    )
    assert window_minima(np.array(values), width).tolist() == [
        min(window) for window in windows
    ]


@thorough_settings
@given(TEXTS, st.integers(1, 50))
def test_slices_keep_every_row_whole(texts, limit):
    cut = split_batches(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], limit
    )
    assert [text for batch in cut for text in batch["text"].to_pylist()] == texts


@thorough_settings
@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 4))
def test_no_group_is_split_between_batches(keys, size):
    batches = pa.table({"key": sorted(keys)}).to_batches(size)
    recut = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(recut, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in recut) == len(set(keys))


@thorough_settings
@given(st.lists(st.tuples(st.integers(0, 70_000), LONGS, LONGS), min_size=1))
def test_parcels_arrive_unchanged(entries):
    sent = pa.table(pack_pairs(*np.array(entries, np.int64).T))
    received = [
        (shard, *pair)
        for at, shard in enumerate(sent["shard"].to_pylist())
        for pair in zip(*unpack_pairs(sent.slice(at, 1)))
    ]
    assert sorted(received) == sorted(entries)


@thorough_settings
@given(st.text("abc", max_size=80), st.text("abé", max_size=80), st.integers(0, 20))
def test_edit_distance_equals_the_full_table(one, other, allowed):
    assert edit_distance(one, other) == reference_edit_distance(one, other)
    assert within_edit_distance(one, other, allowed) == (
        reference_edit_distance(one, other) <= allowed
    )
