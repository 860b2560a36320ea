"""Export tables as SQL scripts of batched upserts, for a PostgreSQL database Spark cannot reach.

A script is a folder of ``.sql`` files. The first creates the schema and table if missing, and the
others contain one ``INSERT ... ON CONFLICT`` statement per line. No file begins or ends a
transaction, so they can be applied in filename order within a single transaction::

    cat <folder>/*.sql | psql --single-transaction --set ON_ERROR_STOP=1 --file -
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
)

from martwright.functions.sql_text import literal, quoted
from martwright.sources import exports, filesystem
from martwright.sources.jdbc import on_conflict
from martwright.sources.scratch import checkpoint
from martwright.sources.text_files import write_parts

INSERT_BATCH_SIZE = 1_000
ROWS_PER_FILE = 500_000

IDENTIFIER_PATTERN = r"[A-Za-z_][A-Za-z0-9_]*"

# Matches one VALUES tuple. Inner parentheses are allowed only in string literals.
TUPLE_PATTERN = r"\((?:[^'()]++|'[^']*+')*+\)"
INSERT_PATTERN = rf"^INSERT INTO \S+ \([^)]*\) VALUES ((?:,?{TUPLE_PATTERN})++)(.*)"


def export_upserts(
    rows: DataFrame,
    location: str,
    name: str,
    table: str,
    columns: str,
    key: Sequence[str],
) -> int:
    """Overwrite ``<location>/<name>`` with a script that upserts ``rows``; return the row count.

    ``rows`` must be unique on ``key``. ``table`` may be schema-qualified, and ``columns`` is its
    column DDL. Every statement has ``INSERT_BATCH_SIZE`` rows, except the last of each file.
    """
    for identifier in (*table.split(".", 1), *rows.columns):
        if not re.fullmatch(IDENTIFIER_PATTERN, identifier):
            raise ValueError(f"{identifier} is not a plain name, which needs no quotes")
    schema = table.rpartition(".")[0]
    definition = f"CREATE SCHEMA IF NOT EXISTS {schema};\n" if schema else ""
    definition += f"CREATE TABLE IF NOT EXISTS {table} ({columns});\n"
    checkpointed = checkpoint(rows)
    statements = _build_upsert_statements(
        checkpointed.frame, table, key, files=checkpointed.rows // ROWS_PER_FILE + 1
    )
    exports.export(
        rows.sparkSession, location, {name: statements}, partial(_write, definition)
    )
    return checkpointed.rows


def read_upserts(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Parse a script into ``row_values``, ``conflict_clause`` and ``statement_id`` per tuple."""
    exports.recover_pending_swap(spark, location)
    lines = spark.read.text(
        filesystem.escape_glob(f"{location}/{name}"), pathGlobFilter="*.sql"
    )
    statements = lines.filter(F.col("value").startswith("INSERT")).select(
        F.regexp_extract("value", INSERT_PATTERN, 1).alias("tuples"),
        F.regexp_extract("value", INSERT_PATTERN, 2).alias("conflict_clause"),
        F.monotonically_increasing_id().alias("statement_id"),
    )
    row_values = F.explode(F.regexp_extract_all("tuples", F.lit(TUPLE_PATTERN), 0))
    return statements.select(
        row_values.alias("row_values"), "conflict_clause", "statement_id"
    )


def _build_upsert_statements(
    rows: DataFrame, table: str, key: Sequence[str], files: int
) -> DataFrame:
    """Build batched upserts in a single shuffle, with one sorted partition per output file."""
    insert_prefix = literal(f"INSERT INTO {table} ({', '.join(rows.columns)}) VALUES ")
    conflict_suffix = literal(f" {on_conflict(rows.columns, key)};")
    key_sql = ", ".join(map(quoted, key))
    values_sql = ", ".join(map(_to_sql_literal, rows.schema))
    row_index_sql = "row_number() OVER (PARTITION BY file ORDER BY key) - 1"
    tuples_sql = "array_join(sort_array(collect_list(struct(place, tuple))).tuple, ',')"
    return (
        rows.selectExpr(
            f"int(pmod(xxhash64({key_sql}), {files})) AS file",
            f"struct({key_sql}) AS key",
            f"'(' || concat_ws(',', {values_sql}) || ')' AS tuple",
        )
        .repartitionById(files, "file")
        .withColumn("place", F.expr(row_index_sql))
        .groupBy("file", F.expr(f"place DIV {INSERT_BATCH_SIZE} AS batch"))
        .agg(
            F.expr(f"{insert_prefix} || {tuples_sql} || {conflict_suffix} AS statement")
        )
        .sortWithinPartitions("batch")
        .select("statement")
    )


def _to_sql_literal(field: StructField) -> str:
    """Return a Spark SQL expression that formats a column as a single-line PostgreSQL literal."""
    expr = f"string({quoted(field.name)})"
    if isinstance(field.dataType, StringType):
        for char, escaped in {"\\": r"\\", "'": "''", "\n": r"\n", "\r": r"\r"}.items():
            expr = f"replace({expr}, {literal(char)}, {literal(escaped)})"
        expr = rf"'E\'' || {expr} || '\''"
    elif not isinstance(field.dataType, (IntegralType, DecimalType, BooleanType)):
        expr = rf"'\'' || {expr} || '\''"
    return f"nvl({expr}, 'NULL')"


def _write(definition: str, statements: DataFrame, folder: str) -> None:
    spark = statements.sparkSession
    for file_number, part in enumerate(write_parts(statements, folder), start=1):
        filesystem.move(spark, part, f"{folder}/{file_number:08d}-upsert.sql")
    filesystem.create_text(spark, f"{folder}/{0:08d}-create.sql", definition)
