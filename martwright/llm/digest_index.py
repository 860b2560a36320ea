"""Exact deduplication against a persistent index of the texts already in a corpus.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by digest. Each batch is
reduced to its distinct digests, a sort-merge anti-join finds the new ones without shuffling the
index, and those are appended. The implementation uses only Spark SQL.
"""

from __future__ import annotations

import json
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.sql_text import literal, alias_expressions
from martwright.llm.corpus import select_texts
from martwright.llm.storage import store
from martwright.operators.joins import lookup_join
from martwright.sources import filesystem
from martwright.sources.scratch import delete_materialized

LAYOUT_FILE = "layout.json"


def compute_digests(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the SHA-256 ``digest`` of the text, lowercasing only ASCII A-Z."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return select_texts(documents).select(
        "doc_id", F.unhex(F.sha2(lowercased, 256)).alias("digest")
    )


class DigestIndex:
    """A bucketed table that maps each ``digest`` to ``keep_id``, its canonical document's id."""

    def __init__(self, spark: SparkSession, table: str, buckets: int) -> None:
        self.spark = spark
        self.table = table
        self.buckets = buckets

    def unseen(self, distinct_df: DataFrame) -> DataFrame:
        """Return the rows whose digest is not in the index. Input digests must be unique."""
        return self._merge_join(distinct_df, "left_anti")

    def add(self, batch_df: DataFrame) -> int:
        """Append a batch's new digests, each with its largest id, and return the number added.

        ``batch_df`` is the output of ``compute_digests``. The operation is idempotent: adding a
        batch again appends only what a failed attempt left out, if anything.
        """
        # Materialize the aggregate, or Spark joins first and sends all copies of a text to one task.
        distinct_digests = store(
            batch_df.groupBy("digest").agg(*alias_expressions(keep_id="max(doc_id)"))
        )
        new_entries = store(self.unseen(distinct_digests.frame))
        if new_entries.rows:
            new_entries.frame.repartition(self.buckets, "digest").write.insertInto(
                self.table
            )
        delete_materialized(distinct_digests, new_entries)
        return new_entries.rows

    def resolve(self, distinct_df: DataFrame) -> DataFrame:
        """Add ``keep_id`` to each row. Input digests must be unique and already indexed."""
        return self._merge_join(distinct_df, "inner")

    def _merge_join(self, distinct_df: DataFrame, how: str) -> DataFrame:
        index_df = self.spark.table(self.table).hint("merge")
        return distinct_df.repartition(self.buckets, "digest").join(
            index_df, "digest", how
        )


@contextmanager
def open_index(
    spark: SparkSession, location: str, buckets: int | None = None
) -> Iterator[DigestIndex]:
    """Open the index at ``location``, registering it in the catalog until the context exits.

    A new index is created with ``buckets`` buckets, by default one per shuffle partition; only
    ``compact`` can change that count. Only one job at a time may write to an index.
    """
    layout_path = f"{location}/{LAYOUT_FILE}"
    if not filesystem.exists(spark, layout_path):
        initial_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        filesystem.create_text(
            spark, layout_path, json.dumps({"buckets": initial_buckets})
        )
    num_buckets = json.loads(filesystem.read_text(spark, layout_path))["buckets"]
    file_system, entries_path = filesystem.locate(spark, f"{location}/entries")
    file_system.mkdirs(entries_path)
    table = f"digest_index_{uuid.uuid4().hex}"
    spark.sql(f"""CREATE TABLE {table} (digest binary, keep_id bigint) USING parquet
        CLUSTERED BY (digest) SORTED BY (digest) INTO {num_buckets} BUCKETS
        LOCATION {literal(file_system.makeQualified(entries_path).toString())}""")
    try:
        yield DigestIndex(spark, table, num_buckets)
    finally:
        # The table is external, so dropping it removes the catalog entry but keeps the files.
        spark.sql(f"DROP TABLE {table}")


def compact(
    spark: SparkSession, location: str, new_location: str, buckets: int | None = None
) -> int:
    """Copy an index to a new location, one sorted file per bucket, and return the count added.

    Every batch adds a file to each bucket, and a growing corpus outgrows the initial number of
    ``buckets``. The source index is left unchanged, and rerunning completes an interrupted copy.
    """
    if not filesystem.exists(spark, f"{location}/{LAYOUT_FILE}"):
        raise FileNotFoundError(f"there is no digest index at {location}")
    with (
        open_index(spark, location) as source_index,
        open_index(
            spark, new_location, buckets or source_index.buckets
        ) as target_index,
    ):
        return target_index.add(
            spark.table(source_index.table).withColumnRenamed("keep_id", "doc_id")
        )


def deduplicate(documents: DataFrame, location: str, instalments: int = 1) -> DataFrame:
    """Add documents to the index at ``location`` and map each one to its canonical document.

    A text that is already indexed keeps its existing canonical document; among new duplicates, the
    one with the largest id is kept. Returns one row per document, even if its input row is repeated:
    ``doc_id``, ``keep_id``, ``group_size`` (number of equal texts in this input), ``kept`` and
    ``text_sha256``. Null and empty texts are treated as equal.

    A large load can be split into ``instalments`` batches in descending id order. The result is
    the same, and batches already appended are preserved if a later one fails.
    """
    digests = store(compute_digests(documents).distinct())
    min_id, max_id = digests.frame.agg(F.min("doc_id"), F.max("doc_id")).first()
    group_sizes_df = digests.frame.groupBy("digest").agg(
        *alias_expressions(group_size="count(*)")
    )
    with open_index(documents.sparkSession, location) as index:
        if digests.rows:
            id_span = max_id - min_id + 1
            boundaries = (
                max_id - id_span * step // instalments
                for step in range(instalments + 1)
            )
            for upper, lower in pairwise(boundaries):
                if upper > lower:
                    index.add(
                        digests.frame.filter(F.col("doc_id").between(lower + 1, upper))
                    )
        groups = store(index.resolve(group_sizes_df))
    return lookup_join(digests.frame, groups.frame, "digest").selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )
