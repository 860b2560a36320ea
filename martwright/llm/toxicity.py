"""A toxicity classifier trained by weak supervision.

1. Lexicon and regex labeling functions vote on every document. Seed lexicons are defined below.
   Further lexicons, and the odds of words too rare for one, are learned from any available labels.
2. A generative label model learns the labeling functions' accuracies and correlations from the
   counts of their vote patterns over the whole corpus.
3. A logistic regression is trained on that model's posterior labels, and scores the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm import arrays, lexicon
from martwright.llm.corpus import (
    drop_null_ids,
    sanitize_text,
    sample_by_id,
    select_texts,
)
from martwright.llm.label_model import LabelModel, fit_label_model, sigmoid
from martwright.llm.parcels import aggregate_counters
from martwright.llm.storage import store
from martwright.llm.tasks import Columns, map_chunks_to_column, map_chunks
from martwright.llm.word_odds import WordOdds
from martwright.llm.words import tokenize_alphanumeric
from martwright.sources.scratch import delete_materialized

# Abusive English terms by category. A trailing asterisk marks a stem.
SEED_LEXICONS = {
    "stupidity": "idiot* stupid* moron* imbecil* cretin* dumb dumbass dimwit* halfwit* brainless",
    "contempt": "loser losers pathetic worthless disgusting despicable clown clowns jerk creep",
    "dehumanising": "scum scumbag* trash vermin filth subhuman* degenerates lowlife* swine",
    "profanity": "fuck* motherfuck* shit shitty bullshit bitch* asshole* bastard* dickhead*",
}

# Regex labeling functions: name -> (label to vote for, pattern).
PATTERNS = {
    "name_calling": (
        1,
        r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a piece of|a waste of) ",
    ),
    "dismissal": (
        1,
        r"(?i)\b(?:shut up|shut your|go to hell|nobody wants you|drop dead)\b",
    ),
    "threat": (
        1,
        r"(?i)\b(?:kill yourself|(?:will|gonna) (?:kill|hurt) you|you should die)\b",
    ),
    "masked_swearing": (1, r"(?i)\b[a-z]{1,2}[*#]{2,}[a-z]{1,4}\b"),
    "shouting": (1, r"\b[A-Z]{3,} [A-Z]{2,} [A-Z]{3,}!{2,}"),
    "courtesy": (0, r"(?i)\b(?:thank you|thanks|kind regards|best wishes)\b"),
}

# Mined terms are split into this many tiers, from a few strong terms to many weak ones. Each tier
# is one labeling function.
NUM_MINED_LEXICONS = 4

# Lexicon hits count as dense when a text has at least one per this many words.
DENSE_WORDS = 200

LABELING_FUNCTION_VOTES = {
    **dict.fromkeys(SEED_LEXICONS, 1),
    **{f"mined_{tier}": 1 for tier in range(NUM_MINED_LEXICONS)},
    **{name: vote for name, (vote, _) in PATTERNS.items()},
    "repeated_hits": 1,
    "dense_hits": 1,
    "very_dense_hits": 1,
    "no_hits": 0,
    "suspect_words": 1,
}

# Texts scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.5

L2_PENALTY = 0.1
NEWTON_STEPS = 50


class TextFeatures(NamedTuple):
    """Per-text bitmasks of the labeling functions that fired, and the classifier features."""

    ballots: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class LabelingFunctions:
    """The hashed lexicon ``terms``, the lexicon index of each term, and the word odds."""

    terms: np.ndarray
    lexicons: np.ndarray
    odds: WordOdds

    @classmethod
    def learn(cls, labelled_df: DataFrame) -> LabelingFunctions:
        """Build labeling functions from the seed lexicons and labelled examples."""
        seeds = [lexicon.hash_terms(terms.split()) for terms in SEED_LEXICONS.values()]
        mined_terms, gains = lexicon.mine_terms(labelled_df, np.concatenate(seeds))
        tiers = (
            NUM_MINED_LEXICONS * (gains.cumsum() - gains / 2) // gains.sum()
        ).astype(int)
        lexicon_ids = np.concatenate(
            [arrays.owners([*map(len, seeds)]), len(seeds) + tiers]
        )
        return cls(
            np.concatenate([*seeds, mined_terms]),
            lexicon_ids,
            WordOdds.count(labelled_df),
        )

    @cached_property
    def index(self) -> pd.Index:
        """A hash index for term lookups."""
        return pd.Index(self.terms)

    def examine(
        self, texts: pa.Array, labels: np.ndarray | float = np.nan
    ) -> TextFeatures:
        """Apply all labeling functions to the full texts and extract classifier features.

        ``labels`` holds the label of each text that was used in training, and NaN for the rest.
        """
        words = tokenize_alphanumeric(texts)
        text_idx, term_idx = lexicon.find_hits(words, self.index)
        hit_counts = np.zeros((len(texts), len(SEED_LEXICONS) + NUM_MINED_LEXICONS))
        np.add.at(hit_counts, (text_idx, self.lexicons[term_idx]), 1)
        regex_matches = [
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            for _, pattern in PATTERNS.values()
        ]
        total_hits = hit_counts.sum(axis=1)
        length_scale = DENSE_WORDS / np.maximum(words.per_text, 1)
        odds = self.odds.evidence(words, np.broadcast_to(labels, len(texts)))
        density = total_hits * length_scale
        odds_density = odds * length_scale
        threshold_flags = (
            total_hits > 1,
            density >= 1,
            density >= 2,
            total_hits == 0,
            odds_density >= 1,
        )
        fired = np.column_stack([hit_counts > 0, *regex_matches, *threshold_flags])
        log_features = np.log1p(
            np.column_stack([hit_counts, total_hits, density, odds, odds_density])
        )
        features = np.column_stack(
            [log_features, *regex_matches, total_hits > 1, np.ones(len(total_hits))]
        )
        return TextFeatures(
            fired @ (1 << np.arange(len(LABELING_FUNCTION_VOTES))),
            features.astype(np.float32),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, the fitted label model and the classifier weights."""

    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        log_odds = self.voters.examine(texts).features @ self.weights
        return sigmoid(log_odds.round(9))


def fit(
    documents_df: DataFrame, labels_df: DataFrame, max_rows: int = 30_000
) -> ToxicityModel:
    """Train on a corpus and ``labels_df`` (see ``resolve_labels``), which may be empty.

    Votes are counted over all documents. Lexicons are mined from a sample of at most ``max_rows``
    labelled documents, which also anchor the label model. The classifier is fitted on that sample
    plus a sample of at most ``max_rows`` documents from the whole corpus.
    """
    corpus_df = select_texts(documents_df)
    corpus_ids_df = sample_by_id(corpus_df.select("doc_id"), max_rows)
    train_ids_df = sample_by_id(labels_df, max_rows).unionByName(
        corpus_ids_df, allowMissingColumns=True
    )
    train_ids_df = train_ids_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = store(
        corpus_df.join(F.broadcast(train_ids_df), "doc_id").dropDuplicates(["doc_id"])
    )

    labeling_fns = LabelingFunctions.learn(sample.frame.where("label IS NOT NULL"))
    labeling_fns_bc = documents_df.sparkSession.sparkContext.broadcast(labeling_fns)
    labels, text_features = _collect_features(sample.frame, labeling_fns_bc)
    delete_materialized(sample)

    label_model = _train_label_model(
        corpus_df, labeling_fns_bc, labels, text_features.ballots
    )
    targets = np.where(
        np.isnan(labels),
        label_model.posterior(_unpack_votes(text_features.ballots)),
        labels,
    )
    return ToxicityModel(
        labeling_fns,
        label_model,
        _fit_logistic_regression(text_features.features, targets),
    )


def score(model: ToxicityModel, documents_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5).

    The score depends only on the text. An empty text scores the same as any other text with no
    matches. Duplicate rows are each scored, not deduplicated.
    """
    model_bc = documents_df.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        yield chunk["doc_id"], model_bc.value.scores(chunk["text"])

    scored_df = map_chunks(
        select_texts(documents_df), score_chunk, "doc_id bigint, score double"
    )
    return scored_df.withColumn("predicted", F.expr(f"int(score >= {THRESHOLD})"))


def filter_non_toxic(model: ToxicityModel, documents_df: DataFrame) -> DataFrame:
    """Return the rows that ``score`` predicts as non-toxic, with all columns and no shuffle.

    Duplicate rows are either all kept or all dropped.
    """
    model_bc = documents_df.sparkSession.sparkContext.broadcast(model)

    def predict_non_toxic(chunk: pa.RecordBatch) -> np.ndarray:
        return model_bc.value.scores(chunk["text"]) < THRESHOLD

    is_non_toxic = map_chunks_to_column(
        documents_df.sparkSession, predict_non_toxic, "boolean", text=sanitize_text()
    )
    return drop_null_ids(documents_df).where(is_non_toxic)


def _collect_features(
    sample_df: DataFrame, labeling_fns_bc: Broadcast
) -> tuple[np.ndarray, TextFeatures]:
    """Collect the bounded sample's labels (NaN if unlabelled) and features to the driver."""
    num_features = labeling_fns_bc.value.examine(pa.array([""])).features.shape[1]

    def extract_features(chunk: pa.RecordBatch) -> Iterator[Columns]:
        vote_masks, features = labeling_fns_bc.value.examine(chunk["text"])
        packed_features = arrays.pack(
            features.ravel(), num_features * np.arange(len(chunk) + 1)
        )
        yield chunk["doc_id"], chunk["label"], vote_masks, packed_features

    schema = "doc_id bigint, label double, ballot bigint, features binary"
    table = map_chunks(sample_df, extract_features, schema).toArrow().sort_by("doc_id")
    features = arrays.unpack(table["features"], np.float32)[0].reshape(-1, num_features)
    return table["label"].to_numpy(), TextFeatures(table["ballot"].to_numpy(), features)


def _train_label_model(
    corpus_df: DataFrame,
    labeling_fns_bc: Broadcast,
    sample_labels: np.ndarray,
    vote_masks: np.ndarray,
) -> LabelModel:
    def count_vote_masks(chunk: pa.RecordBatch, counters: np.ndarray) -> None:
        np.add.at(counters, labeling_fns_bc.value.examine(chunk["text"]).ballots, 1)

    counts = aggregate_counters(
        corpus_df.select("text"), count_vote_masks, 1 << len(LABELING_FUNCTION_VOTES)
    )
    observed_masks = np.flatnonzero(counts)
    is_labelled = ~np.isnan(sample_labels)
    anchors, anchor_counts = np.unique(
        2 * vote_masks[is_labelled] + sample_labels[is_labelled], return_counts=True
    )
    # Reweight the labelled documents, however few, to the same total weight as the corpus.
    weights = np.concatenate(
        [
            counts[observed_masks],
            anchor_counts * counts.sum() / max(anchor_counts.sum(), 1),
        ]
    )
    fired = _unpack_votes(
        np.concatenate([observed_masks, anchors // 2]).astype(np.int64)
    )
    labels = np.concatenate([np.full(len(observed_masks), np.nan), anchors % 2])
    return fit_label_model(
        fired, weights, np.array(list(LABELING_FUNCTION_VOTES.values())), labels
    )


def _unpack_votes(vote_masks: np.ndarray) -> np.ndarray:
    return (vote_masks[:, None] >> np.arange(len(LABELING_FUNCTION_VOTES))) & 1 == 1


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit weights to soft targets with Newton's method, on deduplicated rows of ``features``."""
    row_bytes = np.ascontiguousarray(features).view(
        f"V{features.itemsize * features.shape[1]}"
    )
    _, unique_idx, inverse = np.unique(
        row_bytes.ravel(), return_index=True, return_inverse=True
    )
    inputs = features[unique_idx].astype(float)
    counts = np.bincount(inverse)
    target_sums = np.bincount(inverse, targets)

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = inputs @ weights
        return (
            counts @ np.logaddexp(0, log_odds)
            - target_sums @ log_odds
            + L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(inputs.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * probs - target_sums) + L2_PENALTY * weights
        hessian = (inputs.T * (counts * probs * (1 - probs))) @ inputs
        step = np.linalg.solve(hessian + L2_PENALTY * np.eye(len(weights)), gradient)
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return weights
