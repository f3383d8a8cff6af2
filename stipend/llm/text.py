"""Vectorized word and character operations on flat arrays. Null texts are treated as empty."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stipend.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    span_hashes,
    find_true_spans,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

SPACE, NEWLINE, DIGIT = map(ord, " \n0")


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets delimiting each text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array over `data` without copying it. The inverse of `to_utf8_buffer`."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def append_newline(texts: pa.Array) -> pa.Array:
    """Append a newline to each text so that no word or line spans two texts."""
    return pc.binary_join_element_wise(texts.fill_null("").cast(pa.string()), "", "\n")


class Words:
    """The `WORD_PATTERN` matches in a batch of texts: word i is `data[starts[i]:ends[i]]`.

    Text t has `counts[t]` words, starting at word index `first[t]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = to_utf8_buffer(append_newline(texts))
        is_word_byte = (self.data != SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.ends = find_true_spans(is_word_byte)
        word_offsets = np.searchsorted(self.starts, self.byte_bounds)
        self.first = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return span_hashes(self.data, self.starts, self.ends)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words: each distinct word in this batch gets a small unique id."""
        offsets = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        words = from_utf8_buffer(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )
        return words.dictionary_encode().indices.to_numpy()

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of `width` words and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.first, counts), counts


@cache
def folding_table() -> np.ndarray:
    """Build the lookup table that normalizes code points for comparison.

    Letters are lowercased, digits map to 0, combining marks and the newline are preserved, and
    everything else maps to a space.
    """
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    for code_point in range(len(table)):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LMN":
            table[code_point] = (
                DIGIT if category == "N" else ord(chr(code_point).lower()[0])
            )
    table[NEWLINE] = NEWLINE
    return table


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the newline-terminated texts, and per-text offsets."""
    decoded = append_newline(texts).cast(pa.binary()).to_pylist()
    decoded = [text.decode(errors="replace") for text in decoded]
    points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    return points, counts_to_offsets(np.array([len(text) for text in decoded]))
