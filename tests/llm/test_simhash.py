"""Test SimHash fingerprints, radius allocation and near-duplicate groups against brute force."""

import random
from itertools import product

import numpy as np
import pytest
import xxhash

from martwright.llm import parcels, pigeonhole, queries, simhash
from martwright.llm.corpus import read_corpus
from martwright.sources.frames import create_small_df
from tests.llm.support import make_corpus, make_edge_case_rows, filter_valid_rows
from tests.support import rows


def reference_simhash(text):
    words = text.encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def brute_force_groups(fingerprints, distance):
    groups = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in groups else [root_id]
        groups.setdefault(root_id, root_id)
        while stack:
            bits = fingerprints[stack.pop()]
            unvisited = fingerprints.keys() - groups
            neighbours = [
                i for i in unvisited if (fingerprints[i] ^ bits).bit_count() <= distance
            ]
            groups |= dict.fromkeys(neighbours, root_id)
            stack += neighbours
    return sorted(groups.items())


def test_allocation_uses_full_budget_at_minimum_cost():
    costs = np.random.default_rng(0).random((4, 30, 6)).cumsum(axis=2)
    for query, allocation in enumerate(pigeonhole.allocate_budget(costs).T):
        options = [option for option in product(range(6), repeat=4) if sum(option) == 5]
        assert tuple(allocation) == min(
            options, key=lambda o: costs[range(4), query, o].sum()
        )


def test_correlated_bits_share_a_partition_that_probes_skip():
    rng = np.random.default_rng(1)
    correlated_mask = sum(1 << bit for bit in range(0, 64, 4))
    fingerprints = rng.integers(0, 2**64, 50_000, np.uint64) & ~np.uint64(
        correlated_mask
    )
    fingerprints[::2] |= np.uint64(correlated_mask)
    bits = pigeonhole.to_bit_matrix(fingerprints).astype(float)
    layout = pigeonhole.PartitionLayout.by_correlation(
        bits.T @ bits, len(fingerprints), 4
    )
    assert sorted(layout.partitions[0]) == [*range(0, 64, 4)]
    assert sorted(sum(layout.partitions, ())) == [*range(64)]

    histograms = [
        np.bincount(values, minlength=2048)
        for values in layout.section_values(fingerprints)
    ]
    radii = pigeonhole.ProbePlanner(layout, np.array(histograms), 4).radii(
        fingerprints[:100]
    )
    assert (radii[0] == -1).all() and ((radii + 1).sum(axis=0) == 5).all()


def test_partitions_widen_as_the_corpus_grows():
    sizes = [0, 10**4, 10**7, 10**9, 10**11]
    assert [pigeonhole.choose_partition_count(size, 4) for size in sizes] == [
        3,
        3,
        3,
        2,
        2,
    ]
    assert pigeonhole.choose_partition_count(10**6, 0) == 1


@pytest.mark.parametrize(
    "distance, partitions, shard",
    [(4, 2, 300_000), (4, 3, 300_000), (4, 5, 40), (6, 8, 500)],
)
def test_components_of_chains_and_dense_cluster(
    spark, monkeypatch, distance, partitions, shard
):
    monkeypatch.setattr(parcels, "SHARD_RECORDS", shard)
    rng = random.Random(partitions)

    def flip_random_bits(bits, num_flips):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))

    values = [flip_random_bits(0, rng.randrange(4)) for _ in range(300)]
    for _ in range(60):
        values.append(rng.getrandbits(64))
        for _ in range(9):
            step = rng.choice([0, distance, distance, distance + 1])
            values.append(flip_random_bits(values[-1], step))
    fingerprints = dict(zip(rng.sample(range(-500, 5000), len(values)), values))
    signed_rows = [(i, bits - (bits >> 63 << 64)) for i, bits in fingerprints.items()]
    fingerprints_df = create_small_df(
        spark, signed_rows + signed_rows[:9], "doc_id bigint, fingerprint bigint"
    )
    result_df = simhash.components(fingerprints_df, distance, partitions)
    assert rows(result_df, "doc_id", "component_id") == brute_force_groups(
        fingerprints, distance
    )


@pytest.mark.parametrize(
    "documents", [2 * make_edge_case_rows(), []], ids=["odd", "empty"]
)
def test_handles_edge_case_rows_and_empty_tables(spark, documents):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in filter_valid_rows(documents)
    }
    actual = rows(simhash.find_near_duplicates(make_corpus(spark, documents)))
    expected = [
        (i, fingerprints[i], group) for i, group in brute_force_groups(fingerprints, 4)
    ]
    assert [(i, bits % 2**64, group) for i, bits, group in actual] == expected


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    documents = filter_valid_rows(
        rows(read_corpus(spark, sample_dir), "doc_id", "text")
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in documents}
    expected = [
        (i, f"{fingerprints[i]:016x}", group)
        for i, group in brute_force_groups(fingerprints, 4)
    ]
    assert rows(queries.near_duplicate_groups(spark, sample_dir)) == expected
