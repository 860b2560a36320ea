"""Test pruned retrieval against brute-force scoring, and leak detection on synthetic documents."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from martwright.llm import arrays, decontamination, queries
from martwright.llm.corpus import read_corpus
from martwright.llm.wand import Bm25Index
from martwright.sources.frames import create_small_df
from tests.llm.support import (
    LONG_TEXT,
    make_corpus,
    replace_random_words,
    make_edge_case_rows,
    tokenize_words,
    generate_words,
    filter_valid_rows,
)
from tests.support import executed_plan, rows

ITEM_SCHEMA = "item_id bigint, question string, answer string"


def bm25_shares(items):
    doc_freq = Counter(word for item in items for word in set(item))
    avg_length = sum(map(len, items)) / len(items)
    for item in items:
        length_norm = 1.2 * (0.25 + 0.75 * len(item) / avg_length)
        weights = {
            word: math.log(
                1 + (len(items) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            * (2.2 * count / (count + length_norm))
            for word, count in Counter(item).items()
        }
        yield {word: weight / sum(weights.values()) for word, weight in weights.items()}


@pytest.mark.parametrize("block_items", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.21, 0.52, 1])
def test_wand_retrieves_exactly_the_items_above_the_threshold(block_items, threshold):
    rng = random.Random(block_items)

    def random_terms(size_limit):
        return [int(300 ** rng.random()) for _ in range(rng.randrange(size_limit))]

    items = [random_terms(25) for _ in range(150)]
    words = np.array([word for item in items for word in item], np.uint64)
    index = Bm25Index(words, np.array([*map(len, items)]), block_items)
    passages = items + [random_terms(90) for _ in items]
    query_words = [sorted(set(passage) & set(words.tolist())) for passage in passages]
    terms = np.searchsorted(
        index.terms, np.array([w for query in query_words for w in query], np.uint64)
    )

    actual = sorted(
        index.search(
            terms, arrays.sizes_to_offsets([*map(len, query_words)]), threshold
        )
    )
    scores = [
        (q, i, sum(shares.get(word, 0) for word in query))
        for i, shares in enumerate(bm25_shares(items))
        for q, query in enumerate(query_words)
    ]
    min_score = threshold - 1e-7
    assert actual == [
        (q, i, pytest.approx(s)) for q, i, s in sorted(scores) if s >= min_score
    ]


@pytest.mark.parametrize("index_bytes", [1 << 20, 2000])
def test_detects_leaks_at_any_offset_and_ignores_shared_vocabulary(
    spark, monkeypatch, index_bytes
):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    rng = random.Random(0)
    questions = [generate_words(rng, size, 10**5) for size in [*[30] * 20, 700]]
    items = [(i, " ".join(words), f"answer{i}") for i, words in enumerate(questions)]
    items += [items[0], (50, None, None), (51, "...", ""), (None, "no id", None)]

    def pad_with_filler(words, offset):
        return " ".join(
            [*generate_words(rng, offset), *words, *generate_words(rng, 50)]
        )

    contaminated = [
        (i, pad_with_filler([*questions[0], "answer0"], i)) for i in range(70)
    ]
    contaminated += [
        (100, ", ".join(questions[1]).upper() + "?\nThe answer is: ANSWER1"),
        (101, pad_with_filler(replace_random_words(rng, questions[2], 2), 9)),
        (102, f"{LONG_TEXT} {items[3][1]} {items[20][1]}"),
    ]
    clean = [
        (200, pad_with_filler(sorted(questions[4]), 5)),
        (201, pad_with_filler(questions[5][:8], 5)),
    ]
    clean += make_edge_case_rows()
    documents_df = make_corpus(spark, [*contaminated, contaminated[0], *clean])
    leaks_df = decontamination.find_leaks(
        documents_df, create_small_df(spark, items, ITEM_SCHEMA)
    )
    actual = {
        row.doc_id: row
        for row in decontamination.summarize_contamination(
            documents_df, leaks_df
        ).collect()
    }

    expected = {**{i: [0] for i in range(70)}, 100: [1], 101: [2], 102: [3, 20]}
    expected |= {doc_id: [] for doc_id, _ in filter_valid_rows(clean)}
    assert {doc_id: row.item_ids for doc_id, row in actual.items()} == expected
    assert all(row.contaminated == bool(row.item_ids) for row in actual.values())
    assert (
        actual[100].score,
        actual[100].question_overlap,
        actual[100].answer_overlap,
    ) == (1, 1, 1)
    assert actual[101].question_overlap < 1 and actual[101].answer_overlap == 0

    clean_df = decontamination.filter_uncontaminated(
        documents_df, create_small_df(spark, items, ITEM_SCHEMA)
    )
    assert rows(clean_df) == rows(
        make_corpus(spark, clean).filter("doc_id IS NOT NULL")
    )


def test_question_and_answer_overlap_are_checked_separately(spark):
    question, answer = (
        [f"{prefix}{i}" for i in range(n)] for prefix, n in (("q", 14), ("a", 40))
    )
    items = [
        (1, " ".join(question), " ".join(answer)),
        (2, "what is it", "a small made up bird"),
    ]
    passages = {
        "question and start of answer": (question + answer[:10], [1]),
        "question alone": (question, [1]),
        "answer alone": (answer, []),
        "answer and end of question": (question[9:] + answer, [1]),
        "short question alone": (["what is it"], []),
        "short question answered": (["What is it? A small made-up bird."], [2]),
    }
    documents_df = make_corpus(
        spark, enumerate(" ".join(words) for words, _ in passages.values())
    )
    leaks_df = decontamination.find_leaks(
        documents_df, create_small_df(spark, items, ITEM_SCHEMA)
    )
    actual = rows(
        decontamination.summarize_contamination(documents_df, leaks_df),
        "doc_id",
        "item_ids",
    )
    assert actual == list(enumerate(ids for _, ids in passages.values()))


def brute_force_passage_matches(documents, items):
    doc_freq = Counter(
        word for question, answer in items for word in {*question, *answer}
    )
    avg_length = sum(len(question + answer) for question, answer in items) / len(items)

    def normalized_bm25(words, passage):
        weights = {
            word: math.log(
                1 + (len(items) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            * (count / (count + 1.2 * (0.25 + 0.75 * len(words) / avg_length)))
            for word, count in Counter(words).items()
        }
        return sum(weights[word] for word in weights.keys() & passage) / sum(
            weights.values()
        )

    def count_covered_words(part, passage):
        ngram_size = min(4, len(part))
        text = f" {' '.join(passage)} "
        starts = range(len(part) - ngram_size + 1)
        matched_starts = [
            i for i in starts if f" {' '.join(part[i : i + ngram_size])} " in text
        ]
        return len(
            {position for i in matched_starts for position in range(i, i + ngram_size)}
        )

    for (doc_id, words), (item_id, (question, answer)) in product(
        documents, enumerate(items)
    ):
        stride = 64 if len(question + answer) <= 64 else 256
        for start in range(0, max(len(words) - stride, 1), stride):
            passage = words[start : start + 2 * stride]
            score = max(
                normalized_bm25(question, passage),
                normalized_bm25(question + answer, passage),
            )
            counts = count_covered_words(question, passage), count_covered_words(
                answer, passage
            )
            overlap = sum(counts) / len(question + answer)
            question_overlap = counts[0] / len(question)
            answer_overlap = counts[1] / len(answer)
            both_match = (
                overlap >= 0.5 and min(question_overlap, answer_overlap) >= 0.25
            )
            if score >= 0.5 - 1e-7 and (
                both_match or (question_overlap >= 0.6 and len(question) >= 8)
            ):
                yield doc_id, item_id, start, pytest.approx(
                    score
                ), overlap, question_overlap, answer_overlap


@pytest.mark.parametrize("index_bytes", [1 << 20, 4000])
def test_rows_and_scores_are_independent_of_index_sharding(
    spark, monkeypatch, index_bytes
):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    rng = random.Random(1)
    items = [
        [generate_words(rng, rng.randint(2, 50), 500) for _ in "qa"] for _ in range(25)
    ]

    def make_document():
        leaked = replace_random_words(
            rng, sum(rng.choice(items), []), rng.randrange(12)
        )
        start = rng.randrange(len(leaked) // 2)
        end = rng.randint(20, 100)
        return (
            generate_words(rng, rng.randrange(300))
            + leaked[start:end]
            + generate_words(rng, 9)
        )

    documents = [(doc_id, make_document()) for doc_id in range(120)]
    documents_df = make_corpus(
        spark, [(doc_id, " ".join(words)) for doc_id, words in documents]
    )
    items_df = create_small_df(
        spark, [(i, *map(" ".join, item)) for i, item in enumerate(items)], ITEM_SCHEMA
    )
    leaks_df = decontamination.find_leaks(documents_df, items_df)
    assert rows(leaks_df) == list(brute_force_passage_matches(documents, items)) != []
    assert executed_plan(leaks_df).count("MapInArrow") == 1


@pytest.mark.parametrize("items", [[], [(1, "", None)], [(1, "a b c", None)]])
def test_empty_tables(spark, items):
    items_df = create_small_df(spark, items, ITEM_SCHEMA)
    for documents in ([], [(1, None), (2, "x")]):
        assert (
            rows(decontamination.find_leaks(make_corpus(spark, documents), items_df))
            == []
        )


def test_sample_corpus_is_consistent_with_brute_force_search(spark, sample_dir):
    items = [
        (i, tokenize_words(text))
        for i, text in read_corpus(spark, sample_dir, "benchmark").collect()
    ]
    actual = dict(
        rows(queries.benchmark_contamination(spark, sample_dir), "doc_id", "item_ids")
    )
    assert any(actual.values())
    for doc_id, text in filter_valid_rows(
        rows(read_corpus(spark, sample_dir), "doc_id", "text")
    ):
        words = tokenize_words(text)
        normalized_text, word_set = " ".join(words), set(words)
        exact_matches = {i for i, item in items if " ".join(item) in normalized_text}
        candidates = {
            i
            for i, item in items
            if sum(word in word_set for word in item) >= len(item) / 2
        }
        assert exact_matches <= set(actual[doc_id]) <= candidates
