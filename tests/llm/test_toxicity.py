"""Tests for the label model on simulated labeling functions and the classifier on held-out data.

The toxic sentences and the foreign-language words are synthetic test data.
"""

import math
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martwright.llm import lexicon, queries, toxicity
from martwright.llm.corpus import held_out, resolve_labels, read_corpus
from martwright.llm.label_model import fit_label_model
from martwright.llm.word_odds import WordOdds
from martwright.llm.words import tokenize_alphanumeric
from martwright.sources.frames import create_small_df
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    generate_words,
    filter_valid_rows,
)
from tests.support import rows


def labels(spark, records):
    return resolve_labels(
        create_small_df(spark, records, "doc_id bigint, toxic int"), "toxic"
    )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.3
    rates = np.array([[0.02, 0.1, 0.05, 0.2, 0.7], [0.7, 0.6, 0.8, 0.5, 0.05]])
    fired = rng.random((len(y_true), 5)) < rates[y_true.astype(int)]
    fired, votes = np.column_stack([fired, fired[:, 1]]), np.array([1, 1, 1, 1, 0, 1])
    patterns, counts = np.unique(fired, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, votes, np.full(len(counts), np.nan))
    true_accuracies = [
        (y_true[column] == vote).mean() for column, vote in zip(fired.T, votes)
    ]
    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.03)
    assert model.correlations[1, 5] > 0.95 and abs(model.correlations[0, 2]) < 0.1
    assert model.posterior(np.array([[0, 1, 0, 0, 0, 1]], bool))[0] < 0.5


def test_classifier_trains_on_labeling_functions_without_labels(spark):
    rng = random.Random(0)
    insults = [
        "you are such an IDIOT, pathetic scum",
        "shut up, stupid loser",
        "worthless trash",
    ]
    texts = [
        " ".join(generate_words(rng, 60)) + " " + insults[i % 3] * (i < 30)
        for i in range(200)
    ]
    model = toxicity.fit(make_corpus(spark, enumerate(texts)), labels(spark, []))
    test_records = [
        (1, "what a disgusting clown, an idiot"),
        (2, "thanks for the kind words"),
    ]
    scores = toxicity.score(model, make_corpus(spark, test_records))
    assert rows(scores, "doc_id", "predicted") == [(1, 1), (2, 0)]


def test_mines_foreign_language_stems_with_edge_case_rows(spark):
    rng = random.Random(1)

    def make_text(toxic):
        toxic_words = [f"grözl{rng.randrange(10**6)}" for _ in range(3 * toxic)]
        return " ".join(generate_words(rng, 80) + toxic_words)

    records = [(i, make_text(i % 8 == 0)) for i in range(240)]
    label_records = [
        *((i, int(i % 8 == 0)) for i in range(120)),
        (0, 0),
        (130, None),
        (None, 1),
        (777, 1),
    ]
    all_records = [*records, records[0], *make_edge_case_rows()]
    documents = make_corpus(spark, all_records)
    scores = rows(
        toxicity.score(toxicity.fit(documents, labels(spark, label_records)), documents)
    )
    assert all(0 <= score <= 1 for _, score, _ in scores)
    expected = sorted(
        (doc_id, int("grözl" in text))
        for doc_id, text in filter_valid_rows(all_records)
    )
    assert [(doc_id, predicted) for doc_id, _, predicted in scores] == expected


def generate_random_words(rng, count, letters):
    return [
        "".join(rng.choices(string.ascii_lowercase, k=letters)) for _ in range(count)
    ]


@pytest.mark.parametrize("vocabulary", [300, 5000])
def test_learns_large_toxic_vocabulary(spark, vocabulary):
    rng = random.Random(vocabulary)
    toxic_words = generate_random_words(rng, vocabulary, letters=8)
    toxic_samples = (rng.sample(toxic_words, 3 * (i % 4 == 0)) for i in range(10_000))
    texts = [generate_words(rng, 60) + sample for sample in toxic_samples]
    documents = make_corpus(spark, enumerate(map(" ".join, texts)))
    model = toxicity.fit(
        documents, labels(spark, [(i, int(i % 4 == 0)) for i in range(8000)])
    )
    test_scores = toxicity.score(model, documents.where("doc_id >= 8000")).toPandas()
    positive_rate = test_scores.groupby(test_scores.doc_id % 4 == 0).predicted.mean()
    assert positive_rate[True] >= 0.9 and positive_rate[False] <= 0.01


def make_short_word_examples(spark):
    """Build labeled examples whose words are too short to be stemmed."""
    rng = random.Random(2)
    neutral_words = generate_random_words(rng, 300, 2)
    toxic_words = generate_random_words(rng, 30, 3)
    examples = [
        (label, rng.choices(neutral_words, k=9) + rng.choices(toxic_words, k=5 * label))
        for label in [1, 0, 0] * 50
    ]
    records = [(i, label, " ".join(words)) for i, (label, words) in enumerate(examples)]
    return examples, create_small_df(
        spark, records, "doc_id bigint, label int, text string"
    )


def test_mining_stops_only_when_remaining_gains_are_below_threshold(spark):
    examples, examples_df = make_short_word_examples(spark)
    mined_hashes = set(lexicon.mine_terms(examples_df, np.empty(0, np.uint64))[0])
    vocabulary = sorted({word for _, words in examples for word in words})
    selected = {
        word
        for word, key in zip(vocabulary, lexicon.hash_terms(vocabulary))
        if key in mined_hashes
    }

    def marginal_gain(word, terms):
        hits = [(label, min(words.count(word), 3), words) for label, words in examples]
        deficits = [
            max(3 - sum(token in terms for token in words), 0) for *_, words in hits
        ]
        return sum(
            min(n, deficit) if label else -n
            for (label, n, _), deficit in zip(hits, deficits)
        )

    assert len(selected) == len(mined_hashes) > 10 and all(
        marginal_gain(word, set()) >= 5 for word in selected
    )
    assert all(marginal_gain(word, selected) < 5 for word in set(vocabulary) - selected)


def test_word_odds_use_leave_one_out_counts(spark):
    examples, examples_df = make_short_word_examples(spark)

    def leave_one_out_evidence(doc_words):
        others = [(label, words) for label, words in examples if words is not doc_words]
        for word in set(doc_words):
            word_labels = [label for label, words in others if word in words]
            ratio = (word_labels.count(1) * 152 / 51 + 0.5) / (
                word_labels.count(0) * 152 / 101 + 0.5
            )
            yield math.log(ratio) * (ratio >= 3)

    tokens = tokenize_alphanumeric(pa.array([" ".join(words) for _, words in examples]))
    actual = WordOdds.count(examples_df).evidence(
        tokens, np.array([label for label, _ in examples])
    )
    assert actual == pytest.approx(
        [sum(leave_one_out_evidence(words)) for _, words in examples]
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, target):
    read_corpus(spark, sample_dir).write.parquet(f"{target}/documents.parquet")
    flipped = F.when(held_out(5), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_corpus(spark, sample_dir, "labels")
    labels_df.withColumn("toxic", flipped).write.parquet(f"{target}/labels.parquet")
    before, after = (
        rows(queries.toxicity_scores(spark, path)) for path in (sample_dir, target)
    )
    assert before == after


def test_empty_corpus_returns_no_scores(spark):
    empty_df = make_corpus(spark, [])
    assert (
        rows(toxicity.score(toxicity.fit(empty_df, labels(spark, [])), empty_df)) == []
    )


def test_held_out_accuracy(spark, sample_dir):
    scores = queries.toxicity_scores(spark, sample_dir)
    assert scores.count() == read_corpus(spark, sample_dir).count()
    held_out_df = scores.join(read_corpus(spark, sample_dir, "labels"), "doc_id").where(
        "held_out"
    )
    positive_rate = held_out_df.toPandas().groupby("toxic").predicted.mean()
    assert positive_rate[1] >= 0.7 and positive_rate[0] <= 0.05
