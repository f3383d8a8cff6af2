"""Tests for tokenization and packing: exact token ids, round trips and the differencing method."""

import os
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stipend.llm import queries, tokens
from stipend.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_windows,
    pack_pieces,
)
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, make_random_words
from tests.support import rows


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(f"set TOKENIZER_DIR to the folder that holds {queries.TOKENIZER}")
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed_window_lengths(lengths: list[int], capacity: int) -> list[int]:
    return sorted(
        sum(lengths[i] for i in window) for window in pack_windows(lengths, capacity)
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer_file, monkeypatch, name
):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 50_000)
    definition = Path(tokenizer_file).with_name(name).read_text(encoding="utf-8")
    rng = Random(0)
    encoder = tokens.Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    fragments = [
        *"   \n\n\t\r.,'sdA7é!\0\x1c\x85\u00a0\u3000\U0001f600",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    for batch_size in (3000, 1, 3000, 3000):
        texts = [
            None,
            *(
                "".join(rng.choices(fragments, k=rng.randrange(25)))
                for _ in range(batch_size - 1)
            ),
        ]
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [encode_text(tokenizer, text) for text in texts]


def test_differencing_matches_textbook_partitions():
    assert packed_window_lengths([8, 7, 6, 5, 4], 16) == [14, 16]
    assert packed_window_lengths([5, 5, 5, 4, 4, 3, 3, 1], 11) == [9, 10, 11]


def test_window_count_increases_when_capacity_is_exceeded():
    assert packed_window_lengths([8, 7, 6, 5, 4], 15) == [8, 11, 11]
    assert packed_window_lengths([6] * 7, 10) == [6] * 7
    with pytest.raises(ValueError, match="longer"):
        pack_windows([11], 10)


@settings(max_examples=200)
@given(st.lists(st.integers(1, 20)))
def test_each_item_is_packed_once_within_capacity(lengths):
    assert sorted(sum(pack_windows(lengths, 20), [])) == list(range(len(lengths)))
    assert all(
        0 < window_length <= 20 for window_length in packed_window_lengths(lengths, 20)
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_file):
    rng = Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    documents = [(i, " ".join(make_random_words(rng, i))) for i in (*range(60), 9000)]
    documents += [*EDGE_CASE_ROWS, (70, " a" * 63), *[(71, "one of a flood")] * 300]
    packed_df = pack_pieces(
        tokenize_and_split(make_corpus(spark, documents), tokenizer_file, 64),
        64,
        pool_size=100,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter()
    for piece in packed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        indexed_tokens = enumerate(ids.tolist(), piece.start)
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token) for token in indexed_tokens
        )
        assert piece.length == piece.doc_tokens or piece.doc_tokens > 64
    encoded = [
        (doc_id, [*encode_text(tokenizer, text), 0]) for doc_id, text in documents
    ]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert all(
        len(row.ids) == 4 * sum(row.lengths) <= 4 * 64 for row in sequences.values()
    )


def test_packing_has_low_padding_and_is_partition_invariant(
    spark, sample_tables, tokenizer_file
):
    pieces_df = queries.packed_pieces(spark, sample_tables)
    lengths = [
        length for _, length in rows(pieces_df.groupBy("sequence_id").sum("length"))
    ]
    assert max(lengths) == 1024 and sum(lengths) > 0.97 * 1024 * len(lengths)
    repartitioned_df = queries.read(spark, sample_tables).repartition(3)
    assert rows(queries.packing_manifest(repartitioned_df)) == rows(pieces_df)


def test_empty_corpus_returns_no_rows(spark, tokenizer_file):
    packed_df = pack_pieces(tokenize_and_split(make_corpus(spark, []), tokenizer_file))
    assert rows(assemble_sequences(packed_df)) == []
