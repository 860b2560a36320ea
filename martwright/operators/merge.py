"""Merge, upsert and update operators for immutable tables. Each returns the updated contents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.sql_text import quoted
from martwright.operators.joins import lookup_join

ALWAYS = "true"
NEVER = "false"


def merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    *,
    overwrite: Mapping[str, str],
    insert: str,
) -> DataFrame:
    """Apply updates and inserts in a single join. Rows are never deleted.

    Both sides must have one row per key, so the join cannot be skewed.

    ``overwrite`` maps each updatable column to the SQL condition under which a matched row takes
    the source value, even if it is null. Unmatched source rows are inserted where ``insert`` is
    true, with null in columns that the source lacks. Conditions refer to the two sides by the
    aliases ``target`` and ``source``.
    """
    source_columns = set(source.columns)

    def merged_column_sql(name: str) -> str:
        column = quoted(name)
        if name in key:
            return column
        if name not in source_columns:
            return f"target.{column}"
        use_source = (
            f"_in_target IS NULL OR (_in_source AND ({overwrite.get(name, NEVER)}))"
        )
        return f"if({use_source}, source.{column}, target.{column}) AS {column}"

    flagged_target = target.withColumn("_in_target", F.lit(True)).alias("target")
    flagged_source = source.withColumn("_in_source", F.lit(True)).alias("source")
    return (
        flagged_target.join(flagged_source, list(key), "full")
        .filter(f"_in_target OR ({insert})")
        .selectExpr(*map(merged_column_sql, target.columns))
    )


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert rows with new keys and update matched rows with the source values."""
    overwrite = dict.fromkeys(source.columns, ALWAYS)
    return merge(target, source, key, overwrite=overwrite, insert=ALWAYS)


def insert_if_absent(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert rows with new keys and leave matched rows unchanged."""
    return merge(target, source, key, overwrite={}, insert=ALWAYS)


def update_from(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Update matched rows with the source values, including nulls, without inserting.

    Any number of target rows may share a key, so a dimension can update a fact table.
    """
    update_columns = [name for name in source.columns if name not in key]
    updates = source.select(*key, F.struct(*update_columns).alias("_new"))
    joined = lookup_join(target, updates, key, "left")
    assignments = {name: joined["_new"][name] for name in update_columns}
    return update_where(joined, "_new IS NOT NULL", **assignments).drop("_new")


def update_where(table: DataFrame, condition: str, **assignments: Column) -> DataFrame:
    """Set columns in the rows where the SQL ``condition`` is true."""
    predicate = F.expr(condition)
    return table.withColumns(
        {
            name: F.when(predicate, value).otherwise(table[name])
            for name, value in assignments.items()
        }
    )
