"""Reload the raw real-estate tables from CSV and quarantine rows that violate key constraints.

Each table is first stored as is and validated using only its key columns. It is rewritten only if
there are violations, so full rows of a valid input are never shuffled.

The original data remains available as ``delivered_<table>``, and the file's checksum is recorded.
Unchanged files are not parsed again. Their tables are revalidated only if a parent table has
changed, starting from the original rows because previously rejected rows may now be valid.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.estate.tables import FOREIGN_KEYS, OWN_NAMES, TABLES, FileNames
from martwright.functions.sql_text import literal, quoted
from martwright.operators.checks import (
    IntegrityError,
    dangling_references,
    key_violations,
)
from martwright.operators.joins import lookup_join
from martwright.parallel import run_concurrently
from martwright.sources.csv_files import find_csv, infer_csv, require_csv
from martwright.sources.frames import create_empty_df, create_small_df
from martwright.sources.scratch import MaterializedFrame, checkpoint
from martwright.sources.tables import SCHEMAS
from martwright.sources.text_files import checksum
from martwright.sources.warehouse import Release, publishing

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine"
QUARANTINE_SCHEMA = "table_name string, reason string, copies bigint, record string"
REPORT_TABLE = "load_report"
REPORT_SCHEMA = """
    table_name string, status string, rows_read bigint, repeated_key_rows bigint,
    dangling_rows bigint, rows_loaded bigint, note string"""
SOURCES_TABLE = "source_files"
SOURCES_SCHEMA = "table_name string, checksum string, read_as string, parsed boolean"
COLUMNS_SCHEMA = """
    table_name string, column_name string, column_no int, inferred_type string,
    null_count bigint, row_count bigint"""


class _CheckResult(NamedTuple):
    """Result of one check: valid rows, quarantine records and the rejected row count."""

    passed: DataFrame
    rejects: DataFrame
    reject_count: int


class _ValidationResult(NamedTuple):
    """Counts of rows with primary and foreign key violations, and their quarantine records."""

    repeated: int
    dangling: int
    rejects: DataFrame


def load(
    spark: SparkSession,
    source: str,
    target: str,
    strict: bool = False,
    multiline: bool = True,
    names: FileNames = OWN_NAMES,
) -> dict[str, int]:
    """Overwrite the four raw tables from CSV and write a quarantine table and a load report.

    ``names`` overrides file and header names. A missing file is reported and its existing table is
    retained; the report notes how foreign keys to that table were validated. In strict mode, a
    missing file or any violation fails the load and nothing is published.
    """
    locate_csv = require_csv if strict else find_csv
    paths = {
        name: path
        for name in TABLES
        if (path := locate_csv(spark, source, names.file_of(name)))
    }
    header_to_column = {header: column for column, header in names.headers.items()}
    missing_tables = [name for name in TABLES if name not in paths]
    if missing_tables:
        log.warning("%s has no file for %s", source, ", ".join(missing_tables))

    read_options = json.dumps(
        {"headers": header_to_column, "multiline": multiline}, sort_keys=True
    )
    with publishing(spark, target) as release:
        loaded_versions = {
            row[:3]
            for row in release.read(SOURCES_TABLE, if_absent=SOURCES_SCHEMA).collect()
        }

        def ingest_file(name: str) -> tuple[str, str, str, bool]:
            version = name, checksum(spark, paths[name]), read_options
            if is_new := version not in loaded_versions:
                raw_df = infer_csv(spark, paths[name], multiline).frame
                release.replace(name, raw_df.withColumnsRenamed(header_to_column))
                release.alias(_delivered_table_name(name), name)
            return *version, is_new

        source_rows = run_concurrently(spark, paths, ingest_file).values()
        parsed_tables = {name for name, *_, is_new in source_rows if is_new}
        log.info(
            "files parsed: %s; unchanged: %s",
            sorted(parsed_tables),
            sorted(paths.keys() - parsed_tables),
        )
        results = _validate_changed_tables(release, list(paths), parsed_tables, strict)

        report_rows = [
            (name, "missing", None, None, None, None, None) for name in missing_tables
        ]
        quarantine = create_empty_df(spark, QUARANTINE_SCHEMA)
        for name, (*reject_counts, rejects) in results.items():
            counts = (
                release.row_count(_delivered_table_name(name)),
                *reject_counts,
                release.row_count(name),
            )
            report_rows.append(
                (
                    name,
                    "loaded",
                    *counts,
                    _format_missing_parent_note(release, name, missing_tables),
                )
            )
            quarantine = quarantine.union(rejects)
        audit_tables = {
            QUARANTINE_TABLE: quarantine,
            REPORT_TABLE: create_small_df(spark, report_rows, REPORT_SCHEMA),
            SOURCES_TABLE: create_small_df(spark, source_rows, SOURCES_SCHEMA),
        }
        release.replace_all(audit_tables)
    return {
        name: release.row_count(name)
        for name in (*paths, QUARANTINE_TABLE, REPORT_TABLE)
    }


def describe_sources(spark: SparkSession, source: str) -> DataFrame:
    """Profile the four CSV sources, returning one row per column with its inferred type."""
    inferred = run_concurrently(
        spark, TABLES, lambda name: infer_csv(spark, require_csv(spark, source, name))
    )
    columns = [
        (table, name, position, dtype, csv.null_counts[name], csv.row_count)
        for table, csv in inferred.items()
        for position, (name, dtype) in enumerate(csv.frame.dtypes, start=1)
    ]
    return create_small_df(spark, columns, COLUMNS_SCHEMA)


def _format_missing_parent_note(
    release: Release, name: str, missing_tables: list[str]
) -> str | None:
    """Describe how a table's foreign keys were validated when a parent table's file is missing."""
    notes = [
        (
            f"checked against the earlier {parent}"
            if parent in release
            else f"there is no {parent}, so every reference to it dangles"
        )
        for parent in missing_tables
        if parent in FOREIGN_KEYS.get(name, {}).values()
    ]
    return "; ".join(notes) or None


def _delivered_table_name(name: str) -> str:
    return f"delivered_{name}"


def _validate_changed_tables(
    release: Release, received_tables: list[str], parsed_tables: set[str], strict: bool
) -> dict[str, _ValidationResult]:
    """Validate changed tables and those that reference them. Reuse previous results for the rest."""
    affected_tables = [
        name
        for name in received_tables
        if parsed_tables & {name, *FOREIGN_KEYS.get(name, {}).values()}
    ]
    for name in affected_tables:
        release.alias(name, _delivered_table_name(name))
    tables = {name: release.read(name, if_absent=SCHEMAS[name]) for name in TABLES}

    def enforce_constraints(name: str) -> _ValidationResult:
        if name in affected_tables:
            result, valid_df = _validate_table(name, tables)
        else:
            result = _read_previous_result(release, name)
            valid_df = None
        if reject_count := result.repeated + result.dangling:
            if strict:
                raise IntegrityError(
                    f"{reject_count} rows of {name} break its key or a reference"
                )
            if valid_df is not None:
                release.replace(name, valid_df)
        return result

    return run_concurrently(release.spark, received_tables, enforce_constraints)


def _validate_table(
    name: str, tables: Mapping[str, DataFrame]
) -> tuple[_ValidationResult, DataFrame]:
    """Check the primary key, then the foreign keys. Return the result and the valid rows."""
    pk_check = _deduplicate_by_key(tables[name], name)
    parents = {
        column: tables[parent] for column, parent in FOREIGN_KEYS.get(name, {}).items()
    }
    fk_check = _check_foreign_keys(pk_check.passed, name, parents)
    rejects = pk_check.rejects.union(fk_check.rejects)
    return (
        _ValidationResult(pk_check.reject_count, fk_check.reject_count, rejects),
        fk_check.passed,
    )


def _read_previous_result(release: Release, name: str) -> _ValidationResult:
    report, rejects = (
        release.read(audit_table).filter(F.col("table_name") == name)
        for audit_table in (REPORT_TABLE, QUARANTINE_TABLE)
    )
    return _ValidationResult(
        *report.select("repeated_key_rows", "dangling_rows").first(), rejects
    )


def _deduplicate_by_key(table: DataFrame, name: str) -> _CheckResult:
    """Keep the row that sorts first for each primary key, rejecting duplicates and null keys."""
    key = table.columns[0]
    invalid_keys = checkpoint(key_violations(table, [key]).select(key))
    if not invalid_keys.rows:
        return _make_passing_result(table)
    valid_df, invalid_df = _split_by_keys(table, invalid_keys)
    row_counts = checkpoint(
        invalid_df.selectExpr("struct(*) AS row").groupBy("row").count()
    ).frame
    row_key = f"row.{quoted(key)}"
    deduplicated_df = (
        row_counts.filter(f"{row_key} IS NOT NULL")
        .groupBy(row_key)
        .agg(F.expr("min(row) AS row"))
    )
    rejected_df = (
        row_counts.union(deduplicated_df.selectExpr("row", "-1L"))
        .groupBy("row")
        .agg(F.expr("sum(count) AS copies"))
        .filter("copies > 0")
    )
    reason = f"if({row_key} IS NULL, 'null key', 'repeated key')"
    return _CheckResult(
        passed=valid_df.union(deduplicated_df.select("row.*")),
        rejects=rejected_df.selectExpr(literal(name), reason, "copies", "to_json(row)"),
        reject_count=rejected_df.selectExpr("sum(copies)").first()[0],
    )


def _check_foreign_keys(
    table: DataFrame, name: str, parents: Mapping[str, DataFrame]
) -> _CheckResult:
    """Reject rows with a foreign key value that is missing from the parent table."""
    if not parents:
        return _make_passing_result(table)
    reason = "'unknown ' || array_join(sort_array(collect_set(column_name)), ', ') AS _reason"
    violations_by_row = dangling_references(table, parents).groupBy(
        F.col("row_id").alias(table.columns[0])
    )
    orphan_keys = checkpoint(violations_by_row.agg(F.expr(reason)))
    valid_df, rejected_df = _split_by_keys(table, orphan_keys)
    record_json = "to_json(struct(* EXCEPT (_reason)))"
    rejects = rejected_df.selectExpr(literal(name), "_reason", "1L", record_json)
    return (
        _CheckResult(valid_df, rejects, orphan_keys.rows)
        if orphan_keys.rows
        else _make_passing_result(table)
    )


def _split_by_keys(table: DataFrame, listed: MaterializedFrame) -> list[DataFrame]:
    """Split rows by key into those absent from ``listed`` and those joined with its columns."""
    key = table.columns[0]
    return [
        lookup_join(table, listed, key, how, nulls_match=True)
        for how in ("anti", "inner")
    ]


def _make_passing_result(table: DataFrame) -> _CheckResult:
    return _CheckResult(
        table, create_empty_df(table.sparkSession, QUARANTINE_SCHEMA), 0
    )
