"""Hashed word features, weighted by how much more likely they are in positive (label 1) examples.

A word seen only once or twice has too little support to enter a lexicon, but several such words in
one text add up to a useful signal. The weights are log-count ratios (Wang and Manning, 2012),
computed from a single Spark aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm import arrays
from martwright.llm.lexicon import LEAST_LIFT
from martwright.llm.parcels import aggregate_counters
from martwright.llm.words import WordSpans, tokenize_alphanumeric

BUCKET_BITS = 21

# Pseudocount added to every bucket, split between the labels in proportion to the class priors.
SMOOTHING = 0.5


@dataclass(frozen=True)
class WordOdds:
    """Document ``counts`` by label and hash bucket, and the positive class prior (``share``)."""

    counts: np.ndarray
    share: float

    @classmethod
    def count(cls, labelled_df: DataFrame) -> WordOdds:
        """Compute the counts from a DataFrame with ``label`` and ``text`` columns."""

        def count_buckets(chunk: pa.RecordBatch, counters: np.ndarray) -> None:
            text_idx, buckets = _distinct_pairs(
                *_hash_to_buckets(tokenize_alphanumeric(chunk["text"]))
            )
            np.add.at(
                counters,
                (chunk["label"].to_numpy()[text_idx] << BUCKET_BITS) + buckets,
                1,
            )

        counts = aggregate_counters(
            labelled_df.select("label", "text"), count_buckets, 2 << BUCKET_BITS
        ).reshape(2, -1)
        positive_prior = labelled_df.selectExpr(
            "double((count_if(label = 1) + 1) / (count(*) + 2))"
        ).first()[0]
        return cls((counts * (counts[1] > 0)).astype(np.uint32), positive_prior)

    def evidence(self, words: WordSpans, labels: np.ndarray) -> np.ndarray:
        """Sum the log-count ratios of each text's distinct words whose lift reaches ``LEAST_LIFT``.

        ``labels`` is NaN except for training texts. Those are scored leave-one-out, without their
        own counts, so that their scores are not inflated relative to unseen texts.
        """
        text_idx, buckets = _hash_to_buckets(words)
        seen_idx = np.flatnonzero(self.counts[1][buckets])
        text_idx, buckets = _distinct_pairs(text_idx[seen_idx], buckets[seen_idx])
        neg_freqs, pos_freqs = (
            (self.counts[label][buckets] - (labels[text_idx] == label)) / prior
            + SMOOTHING
            for label, prior in enumerate([1 - self.share, self.share])
        )
        is_high_lift = pos_freqs >= LEAST_LIFT * neg_freqs
        return np.bincount(
            text_idx[is_high_lift],
            np.log(pos_freqs[is_high_lift] / neg_freqs[is_high_lift]),
            len(labels),
        )


def _hash_to_buckets(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    return arrays.owners(words.per_text), (words.hashes() >> 64 - BUCKET_BITS).view(
        np.int64
    )


def _distinct_pairs(
    text_idx: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort((text_idx << BUCKET_BITS) | buckets)
    return np.divmod(pairs[arrays.mark_run_starts(pairs)], 1 << BUCKET_BITS)
