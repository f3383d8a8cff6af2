"""Batch-encode texts with a `tokenizers` model, caching the token ids of each distinct word."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stipend.llm.arrays import counts_to_offsets, concat_ranges
from stipend.llm.text import NEWLINE, SPACE, from_utf8_buffer, to_utf8_buffer

REMEMBERED_BYTES = 1 << 24
WORDS_PER_TEXT = 128
TEXTS_PER_CALL = 16


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Check whether this is a byte-level model whose tokens never cross `_token_boundaries`."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition.get("normalizer")
        and all(
            token["content"].isascii()
            and set(token["content"]).isdisjoint(" \n.,")
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition.get("added_tokens", [])
        )
    )


def _token_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag byte offsets where the byte-level pre-tokenizer always splits, regardless of context."""

    def in_range(low: int, high: int) -> np.ndarray:
        return (data >= low) & (data <= high)

    # Mark the last byte of each character whose UTF-8 lead byte guarantees it is not whitespace.
    is_visible = in_range(0x21, 0x7E)
    is_newline = data == NEWLINE
    is_nonspace = is_visible.copy()
    is_nonspace[1:] |= in_range(0xC3, 0xDF)[:-1]
    is_nonspace[2:] |= (in_range(0xE4, 0xEF) | (data == 0xE0))[:-2]
    is_space = is_newline | (data == SPACE)
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_nonspace[:-1] & is_space[1:]
        | in_range(ord("a"), ord("z"))[:-1] & is_punct[1:]
    )
    is_boundary[2:-1] |= is_nonspace[:-2] & is_newline[1:-1] & is_visible[2:]
    return is_boundary


class Encoder:
    """Batch equivalent of `Tokenizer.encode(text, add_special_tokens=False)`, never truncating."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_wordwise_encoding(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self._by_word:
            encoded = [self._run([text or ""]) for text in texts.to_pylist()]
            return np.fromiter(chain(*encoded), np.uint32), counts_to_offsets(
                list(map(len, encoded))
            )
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = _token_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_utf8_buffer(data, word_offsets).dictionary_encode()
        cache_indices = self._entries(words.dictionary)[words.indices.to_numpy()]
        token_counts = np.diff(self._bounds)[cache_indices]
        ids = self._ids[concat_ranges(self._bounds[cache_indices], token_counts)]
        return (
            ids,
            counts_to_offsets(token_counts)[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _run(self, words: list[str]) -> list[int]:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return self._tokenizer.encode_batch_fast([words], **options)[0].ids

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding any cache misses."""
        if self._words.nbytes > REMEMBERED_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        is_plain_word = np.asarray(
            pc.match_substring_regex(words.take(misses), r"^ \pL+$")
        )
        misses = np.append(misses[is_plain_word], misses[~is_plain_word])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        # Plain words (a space, then letters) encode faster when concatenated, and the pre-tokenizer
        # splits them again at the same boundaries.
        (data, word_offsets), n_plain = to_utf8_buffer(new_words), np.count_nonzero(
            is_plain_word
        )
        text_offsets = np.append(
            word_offsets[:n_plain:WORDS_PER_TEXT], word_offsets[n_plain:]
        )
        texts = from_utf8_buffer(data, text_offsets).to_pylist()
        batches = (
            texts[i : i + TEXTS_PER_CALL] for i in range(0, len(texts), TEXTS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._run, batches)), np.uint32)
        ends = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), word_offsets[1:]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices
