"""Tests for the array, tokenization and sharding utilities used by the operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martwright.llm import arrays, parcels
from martwright.llm.storage import SHUFFLE_CLEANUP_CONF, store
from martwright.llm.tasks import iter_chunks, map_chunks, stream_groups
from martwright.llm.words import tokenize_alphanumeric, tokenize_whitespace
from martwright.session import settings
from martwright.sources import filesystem
from martwright.sources.scratch import delete_materialized
from tests.llm.support import EDGE_CASE_TEXTS, ARROW_BATCH_SIZE_KEY
from tests.support import rows

KEY_ID_DTYPE = np.dtype([("key", "u8"), ("id", "i8")])


def decode_words(words):
    tokens = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2**64 - 1))))
def test_argsort_hashes_is_stable_even_for_non_hash_values(values):
    hashes = np.array(values, np.uint64)
    assert (
        arrays.argsort_hashes(hashes).tolist()
        == np.argsort(hashes, kind="stable").tolist()
    )
    unique = arrays.distinct(hashes)
    assert unique.values[unique.codes].tolist() == values
    assert hashes[unique.first].tolist() == sorted(set(values))


@given(st.lists(st.text(), max_size=5))
def test_tokenize_whitespace_splits_on_ascii_whitespace(texts):
    sliced = pa.array(["skipped", *texts], pa.string()).slice(1)
    assert decode_words(tokenize_whitespace(sliced)) == [
        text.encode().split() for text in texts
    ]


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    words = tokenize_alphanumeric(pa.array(["Ça—VA? “x_1”", ""]))
    assert decode_words(words) == [["ça".encode(), b"va", b"x", b"1"], []]


def test_only_equal_words_share_a_hash():
    similar_words = [
        "a" * size + suffix for size in range(80) for suffix in ("b", "c", "\x00")
    ]
    words = tokenize_whitespace(
        pa.array([*similar_words, *similar_words, *EDGE_CASE_TEXTS[1:]])
    )
    tokens = [word for doc_words in decode_words(words) for word in doc_words]
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_chunks_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["a" * 40, "b" * 40, "c" * 500, None, "d"]})
    assert [len(chunk) for chunk in iter_chunks([batch, batch.slice(0, 0)], 100)] == [
        3,
        2,
    ]


def test_aggregate_counters_sums_across_partitions(spark):
    def update_counters(chunk, counters):
        np.add.at(counters, chunk["id"].to_numpy() % 7, 1)

    assert parcels.aggregate_counters(
        spark.range(700, numPartitions=5), update_counters, 9
    ).tolist() == [100] * 7 + [0, 0]
    assert parcels.aggregate_counters(spark.range(0), update_counters, 2).tolist() == [
        0,
        0,
    ]


@pytest.fixture
def hot_parcels(spark, monkeypatch):
    """Build skewed shard blocks: 300 of 900 records share a key, 10x the target shard size."""
    monkeypatch.setattr(parcels, "SHARD_RECORDS", 30)

    def scatter_chunk(chunk):
        ids = chunk["id"].to_numpy()
        keys = arrays.mix64(np.where(ids % 3, ids, 0).astype(np.uint64))
        yield parcels.scatter(arrays.make_records(KEY_ID_DTYPE, keys, ids), 30)

    return map_chunks(
        spark.range(900, numPartitions=3),
        scatter_chunk,
        parcels.SHARD_BLOCK_SCHEMA,
        chunk_bytes=80,
    )


def test_probe_shards_matches_each_hot_key_pair_once_with_bounded_task_size(
    hot_parcels,
):
    def count_matches(probes, index):
        yield [len(probes)], [len(index)], [
            int((probes["key"][:, None] == index["key"]).sum())
        ]

    schema = "probes int, index int, pairs int"
    split_stats = rows(
        parcels.probe_shards(
            hot_parcels, hot_parcels, KEY_ID_DTYPE, count_matches, schema
        )
    )
    assert sum(pairs for *_, pairs in split_stats) == 300**2 + 600
    assert max(max(row[:2]) for row in split_stats) < 120


def test_skewed_shard_is_split_and_flagged_as_partial(hot_parcels):
    def summarize_shard(records, is_complete):
        yield [len(records)], [is_complete]

    shard_counts = hot_parcels.drop("payload")
    schema = "size int, whole boolean"
    split_stats = rows(
        parcels.map_shards(
            hot_parcels, shard_counts, KEY_ID_DTYPE, summarize_shard, schema
        )
    )
    assert sum(size for size, _ in split_stats) == 900
    assert max(split_stats)[0] < 120
    assert sum(size for size, is_complete in split_stats if not is_complete) >= 300


def test_delete_materialized_removes_only_its_folder_and_config_is_restored(spark):
    original_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    retained_table = store(spark.range(5).distinct())
    deleted_table = store(spark.range(3))
    delete_materialized(deleted_table)
    assert not filesystem.exists(spark, deleted_table.folder)
    assert retained_table.rows == retained_table.frame.count() == 5
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_conf


@pytest.mark.parametrize("size", [0, 3, 1000])
def test_count_shard_records_matches_scatter_counts(size):
    keys = arrays.mix64(np.arange(size, dtype=np.uint64))
    *expected, _ = parcels.scatter(
        arrays.make_records(parcels.COUNTER_DTYPE, keys, 1), 7
    )
    assert [list(column) for column in parcels.count_shard_records(keys, 7)] == [
        list(column) for column in expected
    ]


def test_skewed_group_is_streamed_in_sorted_bounded_batches(spark):
    def summarize_batches(batches):
        id_batches = [batch["id"].to_pylist() for batch in batches]
        yield [max(map(len, id_batches))], [sum(id_batches, [])]

    keyed_df = spark.range(299, -1, -1, 4).selectExpr("id", "int(id < 5) AS key")
    with settings(spark, {ARROW_BATCH_SIZE_KEY: "16"}):
        actual = rows(
            stream_groups(
                keyed_df, "key", summarize_batches, "most int, ids array<int>", ["id"]
            )
        )
    assert actual == [(5, list(range(5))), (16, list(range(5, 300)))]


def test_hot_key_is_aggregated_with_bounded_memory(monkeypatch):
    input_sizes, combine = [], parcels.combine

    def combine_spy(records, *sum_fields):
        input_sizes.append(len(records))
        return combine(records, *sum_fields)

    monkeypatch.setattr(parcels, "SHARD_RECORDS", 10)
    monkeypatch.setattr(parcels, "combine", combine_spy)
    counters = arrays.make_records(
        parcels.COUNTER_DTYPE, np.array([7, 3, 7], np.uint64), 2
    )
    batch = pa.record_batch(
        parcels.scatter(counters, 1), ["shard", "records", "payload"]
    )
    totals = parcels.aggregate_blocks([batch] * 1000, parcels.COUNTER_DTYPE, "count")
    assert totals.tolist() == [(3, 2000), (7, 4000)]
    assert max(input_sizes) < 30
