"""Find record boundaries in parallel in large CSV files with multiline fields.

A line break is inside a field if and only if an odd number of quotes precedes it. A task cannot
know the quote count at the start of its split, but only the parity matters. Each task therefore
counts quotes and records for both cases, and a running sum over one row per split determines which
applies. Single-line records stay in their partition; only multiline records are shuffled.

This only works if quoting follows RFC 4180, so every line is also validated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.sql_text import alias_expressions
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import checkpoint, materialize
from martwright.sources.text_files import read_lines

# A line that starts outside quotes and uses them only around fields. Its last field may be unclosed.
OPEN_FIELD = r'"(?:[^"]++|"")*+'
FIELD = rf'(?:{OPEN_FIELD}"|[^",\r]*+)'
WELL_FORMED_LINE = rf"^(?:{FIELD},)*+(?:{FIELD}\r?|{OPEN_FIELD})\z"

# A line that the line-based reader parses as one record. That reader also splits on carriage
# returns, skips whitespace-only lines and accepts quotes inside unquoted fields.
SINGLE_LINE_FIELD = r'(?:"(?:[^"\r]++|"")*+"|(?!")[^,\r]*+)'
SINGLE_LINE_RECORD = (
    rf"^(?:(?![\x00-\x20]++\z)(?:{SINGLE_LINE_FIELD},)*+{SINGLE_LINE_FIELD})?\r?\z"
)

SPLIT_KEY = ["file", "start"]
FILE_WINDOW = "(PARTITION BY file)"
PRECEDING_SPLITS_WINDOW = "(PARTITION BY file ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


class Records(NamedTuple):
    """Rows of ``file``, ``record_no`` and ``record``; ``unruly`` lists skipped malformed files."""

    frame: DataFrame
    unruly: list[str]


def find_multiline_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return files with a line that is not one complete record. The rest can split at any line."""
    return _collect_file_names(
        read_lines(spark, paths).filter(~F.col("line").rlike(SINGLE_LINE_RECORD))
    )


def read_records(spark: SparkSession, paths: Sequence[str]) -> Records:
    """Read each record's raw text without its trailing line feed, numbered from 0 per file.

    Empty lines between records are skipped. The lines are materialized first because the counts
    depend on the split boundaries, which Spark may choose differently on the next scan.
    """
    line = F.col("line")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    lines_df = materialize(
        read_lines(spark, paths)
        .withColumn("toggles", quote_count % 2 == 1)
        .withColumn("filled", ~line.isin("", "\r"))
        .withColumn("before", _preceding_line_counts("toggles", "filled"))
        .withColumn("fits_outside", line.rlike(WELL_FORMED_LINE))
        .withColumn("fits_inside", F.concat(F.lit('"'), line).rlike(WELL_FORMED_LINE))
        .selectExpr(
            "* EXCEPT (before, file_size)",
            "before.*",
            "int(before.toggled % 2) AS side",
        )
    ).frame
    split_states = checkpoint(_resolve_split_states(lines_df))
    numbered_df = (
        lookup_join(lines_df, split_states, SPLIT_KEY)
        .filter("orderly")
        .withColumn("continues", F.expr("side != outside"))
        .withColumn(
            "record_no", F.expr("base + if(outside = 0, even, odd) - int(continues)")
        )
    )
    single_line_df = numbered_df.filter("filled AND NOT (continues OR toggles)")
    fragments = numbered_df.filter("continues OR toggles").groupBy("file", "record_no")
    record_sql = (
        r"array_join(sort_array(collect_list(struct(start, place, line))).line, '\n')"
    )
    records_df = fragments.agg(*alias_expressions(record=record_sql)).union(
        single_line_df.select("file", "record_no", "line")
    )
    return Records(
        records_df, _collect_file_names(split_states.frame.filter("NOT orderly"))
    )


def _preceding_line_counts(odd_quotes_col: str, non_empty_col: str) -> Column:
    """Count the preceding lines in each partition, avoiding the shuffle a window would need.

    ``place`` counts all lines and ``toggled`` those with an odd number of quotes. ``even`` and
    ``odd`` count non-empty lines by the parity of their own ``toggled`` value; one of these two
    groups holds the lines that start records.
    """

    # Nested functions are pickled by value, so executors do not need this library installed.
    def count_preceding(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        totals = np.zeros((4, 1), np.int64)
        for batch in batches:
            has_odd_quotes, has_text = (
                flags.to_numpy(zero_copy_only=False) for flags in batch
            )
            odd = (totals[1] + has_odd_quotes.cumsum() - has_odd_quotes) % 2 == 1
            increments = np.stack(
                [np.ones_like(odd), has_odd_quotes, has_text & ~odd, has_text & odd]
            )
            counts = totals + increments.cumsum(axis=1) - increments
            totals += increments.sum(axis=1, keepdims=True)
            yield pa.StructArray.from_arrays(
                list(counts), ["place", "toggled", "even", "odd"]
            )

    return_type = "struct<place: bigint, toggled: bigint, even: bigint, odd: bigint>"
    return F.arrow_udf(count_preceding, return_type).asNondeterministic()(
        odd_quotes_col, non_empty_col
    )


def _resolve_split_states(lines_df: DataFrame) -> DataFrame:
    """Resolve the quote state, record offset and validity of each split.

    ``outside`` is the parity (``side``) of lines that start outside quotes, and ``base`` is the
    offset that converts their count to a record number. ``orderly`` is true if every line in the
    file is well formed for its starting state and the last line ends outside quotes.
    """

    def aggregate_by_parity(template: str) -> str:
        return f"array({template.format('side = 0')}, {template.format('side = 1')})"

    split_stats_df = lines_df.groupBy(*SPLIT_KEY).agg(
        *alias_expressions(
            toggles="count_if(toggles)",
            toggled="min(toggled)",
            earlier="array(min(even), min(odd))",
            records=aggregate_by_parity("count_if(filled AND {})"),
            fits=aggregate_by_parity("every(if({}, fits_outside, fits_inside))"),
        )
    )
    outside_sql = (
        f"int((toggled + nvl(sum(toggles) OVER {PRECEDING_SPLITS_WINDOW}, 0)) % 2)"
    )
    return split_stats_df.withColumn("outside", F.expr(outside_sql)).selectExpr(
        *SPLIT_KEY,
        "outside",
        f"nvl(sum(records[outside]) OVER {PRECEDING_SPLITS_WINDOW}, 0) - earlier[outside] AS base",
        f"every(fits[outside]) OVER {FILE_WINDOW} AND sum(toggles) OVER {FILE_WINDOW} % 2 = 0 AS orderly",
    )


def _collect_file_names(df: DataFrame) -> list[str]:
    return sorted(unquote(row.file) for row in df.select("file").distinct().collect())
