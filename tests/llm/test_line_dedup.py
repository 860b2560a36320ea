"""Test line deduplication's filtered similarity join against brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import arrays, line_dedup, parcels, queries, set_join
from martwright.llm.corpus import read_corpus
from tests.llm.support import (
    COLLIDING_WORDS,
    LONG_TEXT,
    make_corpus,
    replace_random_words,
    make_edge_case_rows,
    tokenize_words,
    generate_words,
    filter_valid_rows,
)
from tests.support import executed_plan, rows


def brute_force_dedup(documents, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen, results = [], {}
    for doc_id, text in sorted(set(filter_valid_rows(documents))):
        lines, removed = text.split("\n"), []
        for line_no, words in enumerate(set(tokenize_words(line)) for line in lines):
            sizes = ((len(words & other), len(words) + len(other)) for other in seen)
            if words and any(
                overlap * denominator >= numerator * (total - overlap)
                for overlap, total in sizes
            ):
                removed.append(line_no)
            seen.append(words)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id] = (doc_id, deduped_text, len(lines), removed)
    return sorted(results[doc_id] for doc_id, _ in filter_valid_rows(documents))


def make_near_duplicate_documents(seed):
    """Generate documents from variants of a few base lines, many near the similarity threshold."""
    rng = random.Random(seed)
    base_lines = [
        generate_words(rng, size, 10**5)
        for size in [1, 2, 5, 5, 9, 10, 20, 60, 60, 60, 400]
    ]

    def make_line():
        words = rng.choice(base_lines)
        words = replace_random_words(
            rng, words, rng.randint(len(words) // 16, len(words) // 7 + 1)
        )
        return " ".join(words[rng.randrange(2) :])

    ids = rng.sample(range(1000), 150)
    return [(i, "\n".join(make_line() for _ in range(rng.randint(1, 7)))) for i in ids]


def test_removes_later_duplicates_ignoring_case_word_order_and_punctuation(spark):
    documents = [
        (1, "a b c d e\n---\nA, b c d e!"),
        (2, "d c b a\n---\na b c x y\n"),
        (3, "a b c d z"),
    ]
    assert rows(line_dedup.deduplicate_lines(make_corpus(spark, documents))) == [
        (1, "a b c d e\n---", 3, [2]),
        (2, "---\na b c x y\n", 4, [0]),
        (3, "", 1, [0]),
    ]


@pytest.mark.parametrize("threshold, counter_bits", [(0.8, 16), (0.55, 3), (1, 16)])
def test_candidate_filters_preserve_all_matches(spark, threshold, counter_bits):
    generated = make_near_duplicate_documents(counter_bits)
    documents = [
        *generated,
        *generated[:5],
        *make_edge_case_rows(),
        (9999, LONG_TEXT + " and a little more"),
    ]
    documents.append((10_000, COLLIDING_WORDS))
    result_df = line_dedup.deduplicate_lines(
        make_corpus(spark, documents), threshold, counter_bits
    )
    assert rows(result_df) == brute_force_dedup(documents, threshold)


def test_hash_join_partition_count_scales_with_line_count(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_PER_TASK", 3)
    documents = [(i, f"only{i} here{i}\na line of all") for i in range(50)]
    result_df = line_dedup.deduplicate_lines(make_corpus(spark, documents))
    assert rows(result_df) == brute_force_dedup(documents, 0.8)
    assert re.search(r"hashpartitioning\(doc_id#\w+, 17\)", executed_plan(result_df))


def compute_set_signatures(words, sizes, frequency_cutoff, threshold):
    """Compute signatures for sets of small integers, using each value as its own frequency."""
    hashes = arrays.mix64(np.arange(1, 257, dtype=np.uint64))
    tokens, offsets = set_join.build_ordered_sets(hashes[words], sizes, words)
    is_frequent = np.isin(tokens, hashes[frequency_cutoff:])
    return set_join.build_signatures(tokens, offsets, is_frequent, threshold)


@pytest.mark.parametrize("threshold", [Fraction(n, 10) for n in (2, 5, 7, 8, 9, 10)])
@pytest.mark.parametrize("least_crowded", [0, 3])
def test_similar_sets_of_any_size_share_a_signature_that_passes_the_positional_filter(
    threshold, least_crowded
):
    rng = random.Random(0)
    token_sets = [
        rng.sample(range(size + 3), size) for size in range(1, 45) for _ in range(12)
    ]
    signatures, offsets = compute_set_signatures(
        np.concatenate(token_sets),
        np.array([*map(len, token_sets)]),
        least_crowded,
        threshold,
    )
    signatures_per_set = (
        chunk.tolist() for chunk in np.split(signatures, offsets[1:-1])
    )
    skip_counts = [
        dict(divmod(key, 1 << 16) for key in keys) for keys in signatures_per_set
    ]
    for (a, a_skips), (b, b_skips) in combinations(
        zip(map(set, token_sets), skip_counts), 2
    ):
        if len(a & b) >= threshold * len(a | b):
            shared = a_skips.keys() & b_skips.keys()
            assert any(
                a_skips[key] <= len(a - b) and b_skips[key] <= len(b - a)
                for key in shared
            )


def test_frequent_token_signatures_reduce_candidate_pairs_for_small_vocabulary():
    words = np.random.default_rng(0).integers(0, 100, 12 * 20_000)
    sizes = np.full(20_000, 12)

    def count_candidate_pairs(frequency_cutoff):
        signatures = compute_set_signatures(
            words, sizes, frequency_cutoff, Fraction(4, 5)
        )[0]
        return (np.unique(signatures >> 16, return_counts=True)[1] ** 2).sum()

    assert (
        count_candidate_pairs(frequency_cutoff=0)
        < count_candidate_pairs(frequency_cutoff=100) / 15
    )


def test_line_removal_updates_only_text_and_length_of_affected_rows(spark):
    generated = make_near_duplicate_documents(1)
    documents = [*generated, *generated[:5], *make_edge_case_rows()]
    extra_columns = {
        "chars": F.lit(-1),
        "kept": F.struct("lines"),
        "old": F.lit(0),
        "a.b": F.lit(0),
    }
    documents_df = make_corpus(spark, documents).withColumns(extra_columns)
    result_df = line_dedup.remove_duplicate_lines(
        documents_df, counter_bits=16, length_column="chars"
    )
    assert result_df.dtypes == documents_df.dtypes
    assert rows(result_df, "doc_id", "text", "chars", "lines") == [
        (
            (i, text, len(text), "clash")
            if removed
            else (i, dict(documents)[i], -1, "clash")
        )
        for i, text, _, removed in brute_force_dedup(documents, 0.8)
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_documents_ordered_last_match_brute_force(spark):
    generated = make_near_duplicate_documents(2)
    documents = [
        *generated,
        *generated[:5],
        (-(2**63), generated[1][1]),
        (2**63 - 1, generated[0][1]),
        (None, "no id"),
    ]
    low_priority = [*generated[::3], generated[0], documents[-3]]
    low_priority_by_id = dict(low_priority)
    ordered_ids = sorted(
        {i for i, _ in documents if i is not None},
        key=lambda i: (i in low_priority_by_id, i),
    )
    renumbered = [
        (ordered_ids.index(i), text) for i, text in documents if i is not None
    ]
    documents_df = make_corpus(spark, documents)
    compared = line_dedup.compare_lines(
        documents_df, make_corpus(spark, low_priority), counter_bits=16
    )
    result_df = line_dedup.remove_duplicate_lines(documents_df, compared=compared)
    expected = [
        (ordered_ids[rank], text)
        for rank, text, *_ in brute_force_dedup(renumbered, 0.8)
    ]
    assert rows(result_df, "doc_id", "text") == sorted(expected)


@pytest.mark.usefixtures("no_broadcast")
def test_oversized_shards_are_split_without_losing_matches(spark, monkeypatch):
    monkeypatch.setattr(parcels, "SHARD_RECORDS", 12)
    documents = make_near_duplicate_documents(7)
    result_df = line_dedup.deduplicate_lines(
        make_corpus(spark, documents), counter_bits=16
    )
    assert rows(result_df) == brute_force_dedup(documents, 0.8)


@pytest.mark.parametrize(
    "documents", [[], [(1, None), (2, "...")]], ids=["no rows", "no words"]
)
def test_handles_input_without_rows_or_words(spark, documents):
    result_df = line_dedup.deduplicate_lines(
        make_corpus(spark, documents), counter_bits=4
    )
    assert rows(result_df) == brute_force_dedup(documents, 0.8)


def test_deduplicated_sample_corpus_has_no_duplicate_lines(spark, sample_dir):
    deduped_rows = queries.deduplicated_lines(spark, sample_dir).collect()
    assert len(deduped_rows) == read_corpus(spark, sample_dir).count()
    lines = (
        tokenize_words(line) for row in deduped_rows for line in row.text.split("\n")
    )
    word_sets = [frozenset(words) for words in lines if words]
    assert (
        len(word_sets)
        == len(set(word_sets))
        > 0.6 * sum(row.n_lines for row in deduped_rows)
    )
