"""Deduplicate a stream of Parquet files without shuffling full rows.

Only a row's 128-bit fingerprint and location (file and row index) are shuffled and kept in state.
Each micro-batch builds a bitmap of the locations of its new rows and uses it to filter its files.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from martwright.functions.fingerprints import (
    FINGERPRINT_COLUMNS,
    build_fingerprint_exprs,
)
from martwright.functions.sql_text import alias_expressions, quoted
from martwright.sources import filesystem
from martwright.sources.scratch import checkpoint

ROW_LOCATION_EXPRS = (
    "xxhash64(_metadata.file_path) AS _file",
    "_metadata.row_index AS _row",
)

# Number of 64-bit words per bitmap block.
WORDS_PER_BLOCK = 16
BLOCK_EXPR = f"_row DIV {64 * WORDS_PER_BLOCK} AS _block"
WORD = f"int(_row DIV 64 % {WORDS_PER_BLOCK})"
BIT = "shiftleft(1L, int(_row % 64))"

# Broadcast threshold: about 40 MB, covering 200 million rows. Larger batches use a shuffle join.
MOST_BROADCAST_BLOCKS = 200_000


def locate_first_occurrences(stream_df: DataFrame) -> DataFrame:
    """Emit one location per previously unseen row, plus the input file paths, for each batch."""
    fingerprints_df = stream_df.selectExpr(
        *build_fingerprint_exprs(stream_df.columns),
        *ROW_LOCATION_EXPRS,
        "current_timestamp() AS batch",
    )
    # Streaming dropDuplicates would send all duplicates of a row to one task, whereas aggregations
    # combine them map-side. current_timestamp() is fixed per batch, even on replay. Ranking
    # locations by a single number avoids a sort and makes a retried task pick the same occurrence.
    occurrences_df = fingerprints_df.groupBy(*FINGERPRINT_COLUMNS).agg(
        *alias_expressions(
            is_new="min(batch) = max(batch)",
            rank="min(_file ^ _row)",
            _file="min_by(_file, _file ^ _row)",
        )
    )
    locations_df = occurrences_df.filter("is_new").selectExpr(
        "_file", "rank ^ _file AS _row"
    )
    paths_df = stream_df.filter("_metadata.row_index = 0").selectExpr(
        "_metadata.file_path AS path"
    )
    return locations_df.unionByName(paths_df, allowMissingColumns=True)


def read_rows_at_locations(
    places: DataFrame, schema: StructType
) -> tuple[DataFrame, int]:
    """Return the rows for one batch of ``locate_first_occurrences``, and their expected count."""
    words_sql = ", ".join(
        f"bit_or(if(word = {word}, bit, 0))" for word in range(WORDS_PER_BLOCK)
    )
    checkpointed = checkpoint(
        places.selectExpr(
            "path", "_file", BLOCK_EXPR, f"{WORD} AS word", f"{BIT} AS bit"
        )
        .groupBy("path", "_file", "_block")
        .agg(*alias_expressions(_words=f"array({words_sql})", marked="count(bit)"))
    )
    summary_exprs = alias_expressions(
        paths="collect_list(path)", marked="nvl(sum(marked), 0)"
    )
    paths, expected_count = checkpointed.frame.agg(*summary_exprs).first()
    reader = places.sparkSession.read.schema(schema)
    source_df = reader.parquet(
        *(filesystem.escape_glob(unquote(path)) for path in paths)
    )
    bitmap_df = checkpointed.frame.filter("path IS NULL").select(
        "_file", "_block", "_words"
    )
    join_hint = (
        "broadcast" if checkpointed.rows <= MOST_BROADCAST_BLOCKS else "shuffle_hash"
    )
    joined_df = source_df.selectExpr("*", *ROW_LOCATION_EXPRS, BLOCK_EXPR).join(
        bitmap_df.hint(join_hint), ["_file", "_block"]
    )
    return (
        joined_df.filter(f"_words[{WORD}] & {BIT} != 0").select(
            *map(quoted, source_df.columns)
        ),
        expected_count,
    )
