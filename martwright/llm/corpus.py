"""Corpus table reader and transformations shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus(
    spark: SparkSession, source: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` from ``<table>.parquet``."""
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")


def sanitize_text() -> Column:
    """Return ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.expr("make_valid_utf8(coalesce(string(text), ''))")


def drop_null_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return documents.filter("doc_id IS NOT NULL")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, both guaranteed non-null."""
    doc_id = F.expr("bigint(doc_id) AS doc_id")
    return drop_null_ids(documents.select(doc_id, sanitize_text().alias("text")))


def held_out(modulus: int) -> Column:
    """Deterministically flag about one in ``modulus`` ids for evaluation instead of training."""
    return F.expr(f"crc32(string(doc_id)) % {modulus} = 0")


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest id hashes, regardless of partitioning.

    Intended for narrow tables. A plain top-k would send ``max_rows`` rows from every partition to
    one task. Prefiltering with a log-scale histogram of the hashes limits that task to about twice
    ``max_rows`` rows in total.
    """
    log_bucket = F.expr(f"ceil(log2(xxhash64(doc_id) + {2**63}D + 1))")
    cumulative_count = 0
    for bound, count in sorted(df.groupBy(log_bucket).count().collect()):
        cumulative_count += count
        if cumulative_count >= max_rows:
            df = df.filter(log_bucket <= bound)
            break
    return df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def resolve_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, ignoring nulls and resolving conflicts to 1."""
    binary_labels = labels.select(
        F.col("doc_id").cast("bigint"),
        (F.col(column).cast("int") > 0).cast("int").alias("label"),
    )
    return binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
