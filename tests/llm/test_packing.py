"""Test sequence packing: reassembled pieces must exactly match the tokenizer's token IDs."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from martwright.llm import packing, presets, queries
from martwright.llm.corpus import read_corpus
from tests.llm.support import (
    COLLIDING_WORDS,
    make_corpus,
    make_edge_case_rows,
    filter_valid_rows,
)
from tests.support import rows


def assert_round_trip(pieces, documents, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    reassembled = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(reassembled[piece.doc_id])
        assert piece.length.bit_count() == 1 and piece.length <= max_length
        assert len(piece.ids) == 4 * piece.length
        reassembled[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert all(piece.doc_tokens == len(reassembled[piece.doc_id]) for piece in pieces)
    assert reassembled == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in filter_valid_rows(documents)
    }


def test_document_length_is_split_into_powers_of_two():
    doc_indices, lengths = packing.split_power_of_two(np.array([1, 21, 8]), 8)
    assert list(zip(doc_indices, lengths)) == [
        (0, 1),
        (1, 8),
        (1, 8),
        (1, 4),
        (1, 1),
        (2, 8),
    ]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_edge_case_texts_round_trip(spark, tokenizer_dir, name, by_word):
    tokenizer_path = os.path.join(tokenizer_dir, f"{name}.json")
    pieces_df = packing.tokenize_and_split(
        make_corpus(spark, make_edge_case_rows()),
        tokenizer_path,
        2,
        256,
        word_by_word=by_word,
    )
    assert_round_trip(pieces_df.collect(), make_edge_case_rows(), tokenizer_path, 256)


def test_encoder_returns_same_ids_after_cache_eviction(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_IDS", 6)
    with open(os.path.join(tokenizer_dir, presets.TOKENIZER), encoding="utf-8") as file:
        encoder = packing._CachingEncoder(file.read())
    texts = "a cat", "a dog, a cat", "unpronounceable zzzyx cat", "", "the cat again"
    for text in (*texts, COLLIDING_WORDS):
        actual = encoder.by_word(pa.array([text]))
        assert actual[0].tolist() == encoder.whole([text])[0].tolist()


def test_sample_corpus_packs_without_padding(spark, sample_dir, tokenizer_dir):
    documents_df = read_corpus(spark, sample_dir)
    pieces = presets.build_token_pieces(documents_df).collect()
    tokenizer_path = os.path.join(tokenizer_dir, presets.TOKENIZER)
    assert_round_trip(
        pieces, rows(documents_df, "doc_id", "text"), tokenizer_path, 4096
    )

    packed = (
        queries.packed_sequences(spark, sample_dir).orderBy("sequence_id").collect()
    )
    assert [(row.sequence_id, row.offset) for row in packed] == [
        (i, 0) for i in range(len(pieces))
    ]
    assert [row.length for row in packed] == sorted(
        (row.length for row in pieces), reverse=True
    )
    checksums = {(row.doc_id, row.start): zlib.crc32(row.ids) for row in pieces}
    assert {(row.doc_id, row.start): row.ids_crc32 for row in packed} == checksums


def test_fills_batches_and_preserves_duplicate_rows(spark, tokenizer_dir, target):
    documents_df = make_corpus(spark, [(i % 9, "a b c d") for i in range(10)])
    packing.write_buckets(
        packing.bucket_by_length(
            presets.build_token_pieces(documents_df), batch_tokens=12
        ),
        target,
    )
    written_df = spark.read.parquet(target)
    expected_sizes = {(4, 0): 3, (4, 1): 3, (4, 2): 3, (4, 3): 1, (1, 0): 10}
    assert Counter(rows(written_df, "length", "batch")) == expected_sizes
    assert rows(written_df, "sequence_id") == [(i,) for i in range(20)]


def test_empty_table_has_no_sequences(spark, tokenizer_dir):
    assert (
        rows(
            packing.bucket_by_length(presets.build_token_pieces(make_corpus(spark, [])))
        )
        == []
    )


def test_max_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        packing.tokenize_and_split(
            make_corpus(spark, []), "unread.json", 2, longest=1000
        )
