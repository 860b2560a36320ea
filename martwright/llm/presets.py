"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import hard_negatives, packing, toxicity
from martwright.llm.corpus import held_out, resolve_labels, read_corpus

# The tokenizer file is resolved relative to the TOKENIZER_DIR environment variable.
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096

# Hold out one in N ids from the language model and the supervised models, respectively.
TEXT_FOLDS, LABEL_FOLDS = 10, 5

# Sample one in N vectors as training triplet anchors and as search queries, respectively.
ANCHOR_EVERY, QUERY_EVERY = 50, 20


def build_token_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of power-of-two length, with ``ids`` and ``ids_crc32``."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = packing.tokenize_and_split(
        documents, tokenizer_path, END_ID, SEQUENCE_TOKENS, word_by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def train_toxicity_model(
    spark: SparkSession, documents: DataFrame, source: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on ``documents`` using the source's training labels."""
    return toxicity.fit(documents, load_training_labels(spark, source, "toxic"))


def load_benchmark_items(spark: SparkSession, source: str) -> DataFrame:
    """Load the source's benchmark items as completion prompts with null answers."""
    items = read_corpus(spark, source, "benchmark")
    return items.selectExpr("item_id", "text AS question", "NULL AS answer")


def build_training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives for a fixed fraction of the embeddings."""
    return hard_negatives.mine_triplets(embeddings, F.col("vec_id") % ANCHOR_EVERY == 0)


def load_training_labels(spark: SparkSession, source: str, label_col: str) -> DataFrame:
    """Load one label column from the source, excluding held-out rows."""
    return resolve_labels(
        read_corpus(spark, source, "labels").filter(~held_out(LABEL_FOLDS)), label_col
    )
