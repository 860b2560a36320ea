"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

A bag-of-n-grams model over hashed unigrams and bigrams is fitted to the target and to the raw text.
A document's weight is the ratio of a passage's probabilities under the two models. Taking the top
k log weights after adding Gumbel noise samples k documents without replacement, in proportion to
those weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm import arrays
from martwright.llm.corpus import select_texts
from martwright.llm.parcels import aggregate_counters
from martwright.llm.tasks import Columns, map_chunks
from martwright.llm.words import tokenize_whitespace
from martwright.operators.ranking import rank_group
from martwright.sources.scratch import materialize


def fit(
    target_df: DataFrame, raw_df: DataFrame, buckets: int = 10_000, prior: float = 10.0
) -> np.ndarray:
    """Return each n-gram bucket's log probability ratio of ``target_df`` to ``raw_df``.

    All rows of both inputs are counted. The target model is smoothed with ``prior`` pseudocounts
    per bucket, distributed as in the raw text, so a small target gives log ratios near zero and an
    empty one gives zero.
    """

    def update_counts(chunk: pa.RecordBatch, counters: np.ndarray) -> None:
        counters += np.bincount(
            _extract_hashed_features(chunk["text"], buckets)[1], minlength=buckets
        )

    target_counts, raw_counts = (
        aggregate_counters(select_texts(df).select("text"), update_counts, buckets)
        for df in (target_df, raw_df)
    )
    raw_model = (raw_counts + 1) / (raw_counts.sum() + buckets)
    target_model = (target_counts + prior * buckets * raw_model) / (
        target_counts.sum() + prior * buckets
    )
    return np.log(target_model / raw_model)


def compute_log_weights(
    log_ratios: np.ndarray, documents: DataFrame, passage_words: int = 128
) -> DataFrame:
    """Return each ``doc_id`` with ``n_features`` and ``log_weight``, both 0 for an empty text.

    A text longer than ``passage_words`` is weighted as its average passage of that length. Every
    word contributes, but long texts do not dominate the sample through length alone.
    """

    def score_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        text_indices, bucket_ids = _extract_hashed_features(
            chunk["text"], len(log_ratios)
        )
        sums = np.bincount(text_indices, log_ratios[bucket_ids], minlength=len(chunk))
        feature_counts = np.bincount(text_indices, minlength=len(chunk))
        yield chunk["doc_id"], feature_counts, sums / np.maximum(
            feature_counts / (2 * passage_words - 1), 1
        )

    schema = "doc_id bigint, n_features bigint, log_weight double"
    return map_chunks(select_texts(documents), score_chunk, schema)


def resample(weighted_df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Add a Gumbel-perturbed ``sample_key`` and flag the top ``fraction`` of rows as ``selected``.

    The noise is a hash of id and seed, so task retries are deterministic. Ties go to the smaller
    id, and duplicate rows get the same flag. The cutoff is exact and computed without a sort.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the share to select must lie between 0 and 1, not {fraction}"
        )
    uniform = f"(shiftrightunsigned(xxhash64({seed}, doc_id), 12) + 0.5D) / {2**52}"
    sample_key = F.expr(f"log_weight - ln(-ln({uniform}))")
    keyed = materialize(weighted_df.withColumn("sample_key", sample_key))
    sample_size = round(fraction * keyed.rows)
    if not sample_size:
        return keyed.frame.withColumn("selected", F.lit(False))
    integer_part = "floor(-sample_key)"
    sort_keys = [
        integer_part,
        f"floor((-sample_key - {integer_part}) * {2**62})",
        "doc_id",
    ]
    return keyed.frame.withColumn(
        "selected", rank_group(keyed, sort_keys, [sample_size]) == 0
    )


def _extract_hashed_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    words = tokenize_whitespace(pc.utf8_lower(texts))
    hashes = words.hashes()
    text_indices = arrays.owners(words.per_text)
    same_text = text_indices[1:] == text_indices[:-1]
    feature_hashes = np.concatenate(
        [hashes, arrays.chain(hashes[:-1], hashes[1:])[same_text]]
    )
    bucket_ids = ((feature_hashes >> 32) * np.uint64(buckets)) >> 32
    return np.concatenate([text_indices, text_indices[1:][same_text]]), bucket_ids.view(
        np.int64
    )
