"""Match lexicons of words and word stems, and mine new terms from labelled documents.

Abuse differs by language and community, so hand-written lists are only a start. As in Snuba (Varma
and Ré, 2018), additional terms are mined from a small labelled dataset.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.sql_text import alias_expressions
from martwright.llm import arrays, parcels
from martwright.llm.storage import store
from martwright.llm.tasks import Columns, map_chunks, map_groups
from martwright.llm.words import WordSpans, hash_spans, tokenize_alphanumeric
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import delete_materialized

# A term is either a whole word or a stem: a word prefix with one of these byte lengths.
STEM_BYTES = range(4, 11)

# Minimum hits needed to explain a document. Also caps the evidence from one term in one document.
MIN_HITS = 3

# Explaining a document takes MIN_HITS hits, plus one for every WORDS_PER_HIT words.
WORDS_PER_HIT = 200

# Minimum lift (frequency ratio of label 1 to label 0) and gain (hits minus cost) of a useful term.
LEAST_LIFT, LEAST_GAIN = 3, 5

TERM_COUNTS_DTYPE = np.dtype([("key", "u8"), ("flagged", "i4"), ("clean", "i4")])


def hash_terms(terms: Sequence[str]) -> np.ndarray:
    """Hash single lowercase words to term keys. A trailing ``*`` marks a stem."""
    hashes = tokenize_alphanumeric(pa.array(terms, pa.string())).hashes()
    return np.where([term.endswith("*") for term in terms], hashes, ~hashes)


def find_hits(words: WordSpans, lexicon: pd.Index) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and ``lexicon`` index of every occurrence of a lexicon term."""
    text_idx, hits = arrays.owners(words.per_text), []
    for keys, word_idx in _extract_terms(words):
        term_idx = lexicon.get_indexer(keys)
        matched = np.flatnonzero(term_idx >= 0)
        hits.append(np.stack([text_idx[word_idx[matched]], term_idx[matched]]))
    return tuple(np.hstack(hits))


def mine_terms(examples: DataFrame, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and gains of terms covering the label 1 examples that ``seeds`` do not explain.

    ``examples`` has ``doc_id``, ``label`` and ``text``. Terms are ranked by how much more often
    they occur under label 1, and each example credits the hits it still needs to its top-ranked
    terms. Terms whose credit outweighs their hits under label 0 are selected, and the rest are
    re-ranked until none has enough gain. This way the many words of a heavily duplicated document
    count as one.

    Only the selected terms are collected, and they are returned in descending order of gain. Each
    covers at least ``LEAST_GAIN`` of the hits the examples need, which bounds the result size.
    """
    bytes_by_label = dict(
        examples.groupBy("label").agg(F.sum(F.octet_length("text"))).collect()
    )
    penalty = min(
        LEAST_LIFT * bytes_by_label.get(1, 0) / (bytes_by_label.get(0) or 1), 1.0
    )
    term_costs = store(
        _find_candidate_terms(examples, sum(bytes_by_label.values()), penalty)
    )
    candidate_hits = store(
        lookup_join(
            _count_unexplained_terms(examples.where("label = 1"), seeds),
            term_costs,
            "key",
        )
    )
    selected_terms = []
    while (
        candidate_hits.rows
        and (best_terms := store(_select_terms_by_gain(candidate_hits.frame))).rows
    ):
        selected_terms += best_terms.frame.collect()
        covered_hits_sql = "sum(if(gain IS NULL, 0, count)) OVER (PARTITION BY doc_id)"
        joined_df = lookup_join(candidate_hits.frame, best_terms, "key", "left")
        updated_df = joined_df.withColumn(
            "wanted", F.expr(f"wanted - {covered_hits_sql}")
        )
        remaining_hits = store(
            updated_df.where("gain IS NULL AND wanted > 0").drop("gain")
        )
        delete_materialized(candidate_hits, best_terms)
        candidate_hits = remaining_hits
    delete_materialized(term_costs, candidate_hits)
    selected_terms.sort(key=lambda row: (-row.gain, row.key))
    keys = np.array([row.key for row in selected_terms], np.int64)
    return keys.view(np.uint64), np.array([row.gain for row in selected_terms])


def _select_terms_by_gain(candidate_hits: DataFrame) -> DataFrame:
    """Return ``key`` and ``gain`` of terms with enough marginal gain after higher-ranked terms."""

    def compute_qualifying_gains(hits: DataFrame) -> DataFrame:
        credit_sql = f"sum(greatest(least(wanted, count, {MIN_HITS}), 0))"
        gains = hits.groupBy("key").agg(
            *alias_expressions(gain=f"{credit_sql} - max(cost)")
        )
        return gains.where(f"gain >= {LEAST_GAIN}")

    gain_window = Window.partitionBy("doc_id").orderBy(F.desc("gain"), "key")
    higher_ranked_hits = F.sum("count").over(gain_window) - F.col("count")
    scored_hits = lookup_join(
        candidate_hits, compute_qualifying_gains(candidate_hits), "key"
    )
    return compute_qualifying_gains(
        scored_hits.withColumn("wanted", F.col("wanted") - higher_ranked_hits)
    )


def _count_unexplained_terms(flagged_df: DataFrame, seeds: np.ndarray) -> DataFrame:
    """Count the non-seed terms in each text that needs more hits than the seeds provide."""

    def count_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        words = tokenize_alphanumeric(chunk["text"])
        seed_lexicon = pd.Index(seeds)
        seed_hits = np.bincount(find_hits(words, seed_lexicon)[0], minlength=len(chunk))
        hits_needed = MIN_HITS + words.per_text // WORDS_PER_HIT - seed_hits
        for keys, text_idx, counts in _count_terms(words):
            is_candidate = (hits_needed[text_idx] > 0) & (
                seed_lexicon.get_indexer(keys) < 0
            )
            doc_ids = chunk["doc_id"].take(text_idx[is_candidate])
            yield doc_ids, hits_needed[text_idx[is_candidate]], keys[is_candidate].view(
                np.int64
            ), counts[is_candidate]

    return map_chunks(
        flagged_df,
        count_chunk,
        "doc_id bigint, wanted bigint, key bigint, count bigint",
    )


def _count_terms(
    words: WordSpans,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield term keys, text indices and per-text counts for whole words and each stem length."""
    text_idx = arrays.owners(words.per_text)
    for keys, word_idx in _extract_terms(words):
        sort_idx = arrays.argsort_hashes(keys)
        keys = keys[sort_idx]
        term_text_idx = text_idx[word_idx[sort_idx]]
        run_starts = np.flatnonzero(
            arrays.mark_run_starts(keys) | arrays.mark_run_starts(term_text_idx)
        )
        yield keys[run_starts], term_text_idx[run_starts], np.diff(
            run_starts, append=len(keys)
        )


def _extract_terms(words: WordSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield term keys and word indices, first for whole words and then for each stem length."""
    word_lengths = words.ends - words.starts
    word_idx = np.arange(len(words.starts))
    yield ~words.hashes(), word_idx
    for length in STEM_BYTES:
        word_idx = word_idx[word_lengths[word_idx] >= length]
        yield hash_spans(
            words.data, words.starts[word_idx], np.full(len(word_idx), length)
        ), word_idx


def _find_candidate_terms(
    examples: DataFrame, total_bytes: int, penalty: float
) -> np.ndarray:
    """Find terms whose label 1 hits outweigh their ``cost`` of ``penalty`` per label 0 hit."""
    # Chunks of text have about one distinct term for every ten bytes.
    num_shards = parcels.shard_count(examples.sparkSession, total_bytes // 10)

    def count_hits_by_label(chunk: pa.RecordBatch) -> Iterator[Columns]:
        for keys, text_idx, counts in _count_terms(
            tokenize_alphanumeric(chunk["text"])
        ):
            capped_counts = np.minimum(counts, MIN_HITS)
            flagged_counts = capped_counts * chunk["label"].to_numpy()[text_idx]
            term_counts = arrays.make_records(
                TERM_COUNTS_DTYPE, keys, flagged_counts, capped_counts - flagged_counts
            )
            yield parcels.scatter(
                parcels.combine(term_counts, "flagged", "clean"), num_shards
            )

    def filter_by_gain(shard: pa.Table) -> Iterator[Columns]:
        term_counts = parcels.combine(
            parcels.unpack_records(shard, TERM_COUNTS_DTYPE), "flagged", "clean"
        )
        cost = penalty * term_counts["clean"]
        is_candidate = term_counts["flagged"] - cost >= LEAST_GAIN
        yield term_counts["key"][is_candidate].view(np.int64), cost[is_candidate]

    partial_counts = map_chunks(
        examples, count_hits_by_label, parcels.SHARD_BLOCK_SCHEMA, chunk_bytes=4 << 20
    )
    return map_groups(
        partial_counts, ["shard"], filter_by_gain, "key bigint, cost double"
    )
