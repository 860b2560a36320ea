"""Read and write CSV in the RFC 4180 dialect used by databases and spreadsheets.

Embedded quotes are doubled, backslashes are literal, leading and trailing spaces are preserved, and
an empty field represents both null and the empty string. None of these are Spark defaults.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    format_plain_decimal,
)
from martwright.functions.sql_text import quoted
from martwright.sources import exports, filesystem
from martwright.sources.csv_records import find_multiline_files, read_records
from martwright.sources.text_files import write_single_file

log = logging.getLogger(__name__)

# By default, the parser treats NUL as a second escape character and drops it.
CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "mode": "FAILFAST"}

# Ordered from narrowest to widest: a column gets the widest type that any of its values needs.
INFERRED_TYPES = ("bigint", "double", "string")

# Files small enough for a single task do not need to be scanned for multiline fields.
ROWS_PER_FILE = 500_000


@dataclass(frozen=True)
class InferredCsv:
    """A CSV source with inferred types, plus the row and null counts collected during inference."""

    frame: DataFrame
    row_count: int
    null_counts: dict[str, int]


def write_csv(
    frame: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write UTF-8 CSV files, each with a header line, to a new folder."""
    frame.write.option("maxRecordsPerFile", rows_per_file).csv(
        folder,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_single_csv(frame: DataFrame, path: str) -> None:
    """Write a single new UTF-8 CSV file with a header, preserving row order.

    Only fields with a comma, quote or line break are quoted. Numbers never use scientific notation.
    """
    values = (
        (
            format_plain_decimal(F.col(quoted(name)))
            if dtype == "double"
            else F.col(quoted(name))
        )
        for name, dtype in frame.dtypes
    )
    header = (
        frame.sparkSession.range(1)
        .select(_record(map(F.lit, frame.columns)))
        .first()[0]
    )
    write_single_file(frame.select(_record(values)), path, header)


def export_csv(
    spark: SparkSession,
    location: str,
    tables: Mapping[str, DataFrame],
    single_files: bool = False,
) -> dict[str, int]:
    """Replace ``<table>.csv`` for every table, all or nothing, and return the row counts.

    Each output is a folder of part files or, with ``single_files``, one file sorted by its first
    column. The sort is stable and reads the table twice, so the input should be materialized.
    """
    files = {
        f"{name}.csv": _sort_by_key(table) if single_files else table
        for name, table in tables.items()
    }
    writer = write_single_csv if single_files else write_csv
    return dict(zip(tables, exports.export(spark, location, files, writer).values()))


def find_csv(spark: SparkSession, location: str, table: str) -> str | None:
    """Return the glob-escaped path of the file or folder ``<table>.csv``, or None if it is missing.

    Any interrupted export to the location is recovered first.
    """
    exports.recover_pending_swap(spark, location)
    path = f"{location.rstrip('/')}/{table}.csv"
    return filesystem.escape_glob(path) if filesystem.exists(spark, path) else None


def require_csv(spark: SparkSession, location: str, table: str) -> str:
    """Like ``find_csv``, but raise ``FileNotFoundError`` if the source is missing."""
    path = find_csv(spark, location, table)
    if path is None:
        raise FileNotFoundError(f"{location} has no CSV source for {table}")
    return path


def read_csv(
    spark: SparkSession, path: str, schema: str, multiline: bool = True
) -> DataFrame:
    """Read a file or folder into ``schema`` by column position; a malformed record fails the job.

    A file larger than ``spark.sql.files.maxPartitionBytes`` is split across tasks. It is first
    scanned for multiline fields and read through ``csv_records`` if it has any. Disable
    ``multiline`` to skip that scan when no field can contain a line break.
    """
    return _read_files(
        spark, path, StructType.fromDDL(schema), multiline, by_name=False
    )


def infer_csv(spark: SparkSession, path: str, multiline: bool = True) -> InferredCsv:
    """Read a file or folder, taking names from the header and inferring types from all records.

    A column is ``bigint`` or ``double`` if all its values are. All other columns, including dates
    and all-null columns, are strings. Spark's built-in inference would also parse ``1d`` or ``NaN``
    as a number and pick a numeric width that varies with the data.
    """
    raw_df = _read_files(
        spark,
        path,
        _build_reader(spark, multiline).csv(path).schema,
        multiline,
        by_name=True,
    )
    columns = [quoted(name) for name in raw_df.columns]
    stats = raw_df.agg(
        F.expr("count(*) AS rows"),
        F.expr(f"array({', '.join(f'count({c})' for c in columns)}) AS filled"),
        F.expr(
            f"array({', '.join(f'max({_type_index_sql(c)})' for c in columns)}) AS widest"
        ),
    ).first()
    types = [
        "string" if index is None else INFERRED_TYPES[index] for index in stats.widest
    ]
    typed_df = raw_df.selectExpr(
        *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in zip(columns, types))
    )
    null_counts = {
        name: stats.rows - non_null
        for name, non_null in zip(raw_df.columns, stats.filled)
    }
    return InferredCsv(typed_df, stats.rows, null_counts)


def _read_files(
    spark: SparkSession, path: str, schema: StructType, multiline: bool, by_name: bool
) -> DataFrame:
    """Read each file with the cheapest safe strategy. ``by_name`` validates every file's header."""

    def read_paths(paths: list[str], whole_files: bool) -> DataFrame:
        return (
            _build_reader(spark, whole_files)
            .schema(schema)
            .csv(paths, enforceSchema=not by_name)
        )

    single_task_files, large_files = (
        _split_files_by_size(spark, path) if multiline else (set(), set())
    )
    if not large_files:
        return read_paths([path], multiline)
    multiline_files = find_multiline_files(spark, _escape_paths(large_files))
    dfs = []
    if splittable_files := large_files - set(multiline_files):
        dfs.append(read_paths(_escape_paths(splittable_files), whole_files=False))
    if multiline_files:
        records_df, malformed_files = read_records(
            spark, _escape_paths(multiline_files)
        )
        dfs.append(_parse_records(records_df, schema, by_name))
        for name in malformed_files:
            log.warning(
                "%s has stray quotes or carriage returns, so one task reads it", name
            )
        single_task_files.update(malformed_files)
    if single_task_files:
        dfs.append(read_paths(_escape_paths(single_task_files), whole_files=True))
    return reduce(DataFrame.union, dfs)


def _split_files_by_size(spark: SparkSession, path: str) -> tuple[set[str], set[str]]:
    """Return the files that fit in one partition and those that do not, reading only metadata."""
    is_large = F.col("length") > spark._jconf.filesMaxPartitionBytes()
    listing_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", is_large)
    )
    small_files, large_files = set(), set()
    for uri, too_large in listing_df.collect():
        (large_files if too_large else small_files).add(unquote(uri))
    return small_files, large_files


def _parse_records(
    records_df: DataFrame, schema: StructType, by_name: bool
) -> DataFrame:
    """Parse all non-header records into columns, matching Spark's multiline CSV reader."""
    # In a file with CRLF line endings, that reader also normalizes CRLF to LF inside fields.
    text = F.expr(r"""if(endswith(record, '\r'),
        replace(left(record, length(record) - 1), '\r\n', '\n'), record)""")
    # from_csv treats an unquoted U+FFFF as the end of input.
    all_quoted = F.regexp_replace(text, '"((?:[^"]++|"")*+)"|([^",]++)', '"$1$2"')
    text = F.when(text.contains("\uffff"), all_quoted).otherwise(text)
    fields = F.from_csv(text, schema.toDDL(), CSV_OPTIONS)
    is_data = F.col("record_no") > 0
    if by_name:
        header = F.array(*(F.lower(fields[name]) for name in schema.names))
        header_matches = header.eqNullSafe(
            F.array(*(F.lower(F.lit(name)) for name in schema.names))
        )
        message = F.concat(F.lit("the header differs in "), "file")
        is_data = F.when(is_data, True).otherwise(
            F.assert_true(header_matches, message).isNotNull()
        )
    return records_df.filter(is_data).select(fields.alias("fields")).select("fields.*")


def _build_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(header=True, multiLine=multiline, **CSV_OPTIONS)


def _escape_paths(files: Iterable[str]) -> list[str]:
    return sorted(map(filesystem.escape_glob, files))


def _sort_by_key(table: DataFrame) -> DataFrame:
    """Sort by the first column, breaking ties by row position so a skewed key can span tasks."""
    return table.orderBy(quoted(table.columns[0]), F.monotonically_increasing_id())


def _record(values: Iterable[Column]) -> Column:
    def format_field(text: Column) -> Column:
        quoted_text = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.coalesce(F.when(text.rlike(r'[,"\r\n]'), quoted_text), text, F.lit(""))

    return F.concat_ws(",", *(format_field(value.cast("string")) for value in values))


def _type_index_sql(column: str) -> str:
    return rf"""CASE
        WHEN {column} RLIKE r'^{INTEGER_PATTERN}\z' AND try_cast({column} AS bigint) IS NOT NULL THEN 0
        WHEN {column} RLIKE r'^{DECIMAL_PATTERN}\z' THEN 1
        WHEN {column} IS NOT NULL THEN 2 END"""
