"""Queries that run each operator with production settings, given a session and a corpus path."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import (
    decontamination,
    digest_index,
    importance,
    language_model,
    licenses,
    line_dedup,
    neighbours,
    packing,
    pseudonyms,
    simhash,
    toxicity,
)
from martwright.llm.corpus import held_out, read_corpus, sample_by_id
from martwright.llm.presets import (
    LABEL_FOLDS,
    QUERY_EVERY,
    TEXT_FOLDS,
    load_benchmark_items,
    build_token_pieces,
    train_toxicity_model,
    load_training_labels,
)
from martwright.sources.scratch import create_scratch_folder

# Maximum number of documents labelled high quality to sample as the quality model's target set.
MAX_TARGET_DOCUMENTS = 1_000_000

PSEUDONYM_KEY_CONF = "spark.martwright.pseudonym.secret"
PSEUDONYM_KEY_ENV_VAR = "MARTWRIGHT_PSEUDONYM_KEY"


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = build_token_pieces(read_corpus(spark, source))
    piece_metadata = pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    )
    return packing.bucket_by_length(piece_metadata)


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 90% of the corpus."""
    documents = read_corpus(spark, source)
    model = language_model.train(documents.filter(~held_out(TEXT_FOLDS)))
    return language_model.score(model, documents).select(
        "doc_id",
        held_out(TEXT_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.smoothing.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_sample(spark: SparkSession, source: str) -> DataFrame:
    """Compute importance weights against documents labelled high quality and flag sampled rows.

    The sampling fraction is the positive rate of the training labels, or 1 if there are no labels.
    """
    documents = read_corpus(spark, source)
    labels = load_training_labels(spark, source, "quality")
    target_ids = sample_by_id(
        labels.filter("label = 1").select("doc_id"), MAX_TARGET_DOCUMENTS
    )
    log_ratios = importance.fit(
        documents.join(F.broadcast(target_ids), "doc_id", "semi"), documents
    )
    sample_fraction = labels.agg(F.expr("coalesce(avg(label), 1)")).first()[0]
    resampled = importance.resample(
        importance.compute_log_weights(log_ratios, documents), sample_fraction
    )
    return resampled.withColumn("held_out", held_out(LABEL_FOLDS))


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Load the corpus into a new digest index and map each document to its canonical copy."""
    index_path = create_scratch_folder(spark, "digest-index")
    return digest_index.deduplicate(
        read_corpus(spark, source), index_path, instalments=2
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = read_corpus(spark, source)
    scores = toxicity.score(train_toxicity_model(spark, documents, source), documents)
    return scores.select(
        "doc_id", held_out(LABEL_FOLDS).alias("held_out"), "score", "predicted"
    )


def license_matches(spark: SparkSession, source: str) -> DataFrame:
    """Find license texts and notices in each document."""
    return licenses.scan(read_corpus(spark, source))


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines with a Jaccard similarity of at least 0.8 to an earlier line in the corpus."""
    return line_dedup.deduplicate_lines(read_corpus(spark, source))


def pseudonymized_texts(spark: SparkSession, source: str) -> DataFrame:
    """Pseudonymize documents using the key in the Spark config, falling back to the environment."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None) or os.environ.get(
        PSEUDONYM_KEY_ENV_VAR
    )
    if not key:
        raise ValueError(
            f"put a secret key in {PSEUDONYM_KEY_CONF} or {PSEUDONYM_KEY_ENV_VAR}"
        )
    return pseudonyms.pseudonymize(read_corpus(spark, source), key.encode())


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    documents = read_corpus(spark, source)
    leaks = decontamination.find_leaks(documents, load_benchmark_items(spark, source))
    return decontamination.summarize_contamination(documents, leaks)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and cluster (Hamming distance up to 4)."""
    groups = simhash.find_near_duplicates(read_corpus(spark, source))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_corpus(spark, source, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings.filter(f"vec_id % {QUERY_EVERY} = 0"), embeddings
    )
