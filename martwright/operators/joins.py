"""Join operators that handle skewed keys."""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.sql_text import literal, quoted
from martwright.sources.frames import FIXED_WIDTH_TYPES
from martwright.sources.scratch import MaterializedFrame

# Join keys for the two DataFrames returned by ``stack_references``.
REFERENCE_COLUMNS = ("value", "parent")


def fits_broadcast(
    table: DataFrame | MaterializedFrame, rows: int | None = None
) -> bool:
    """Return whether a table is guaranteed to fit within the session's broadcast threshold.

    This requires a materialized table's measured size, or a fixed-width schema and an upper bound
    on the row count (``rows``).
    """
    if isinstance(table, MaterializedFrame):
        df, size_bytes = table.frame, table.size
    elif rows is not None and all(
        isinstance(f.dataType, FIXED_WIDTH_TYPES) for f in table.schema
    ):
        df = table
        size_bytes = rows * table._jdf.schema().defaultSize()
    else:
        return False
    return (
        size_bytes is not None
        and size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame | MaterializedFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    dimension_rows: int | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with few rows per key (inner, left, semi or anti).

    Each side is read once, and the fact columns keep their order. A broadcast hint is added only
    if ``fits_broadcast`` proves it safe. Otherwise Spark picks the strategy, and in a shuffle join
    adaptive query execution (AQE) splits the skewed partitions.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    key_aliases = {key: f"_same_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        f"{quoted(key)} {equality_op} {quoted(alias)}"
        for key, alias in key_aliases.items()
    ]
    dimension_df = (
        dimension.frame if isinstance(dimension, MaterializedFrame) else dimension
    )
    renamed = dimension_df.withColumnsRenamed(key_aliases)
    if fits_broadcast(dimension, dimension_rows):
        renamed = F.broadcast(renamed)
    else:
        conditions.append(_skew_join_key(facts, renamed, keys[0], key_aliases[keys[0]]))
    return facts.join(renamed, F.expr(" AND ".join(conditions)), how).drop(
        *key_aliases.values()
    )


def select_key_as(df: DataFrame, alias: str) -> DataFrame:
    """Select a table's primary key (its first column) as ``alias``."""
    return df.selectExpr(f"{quoted(df.columns[0])} AS {quoted(alias)}")


def stack_references(
    child: DataFrame, parents: Mapping[str, DataFrame], data_type: str = "bigint"
) -> tuple[DataFrame, DataFrame]:
    """Unpivot non-null foreign keys and union the parent keys, so one join can validate them all.

    ``parents`` maps each foreign key column to its parent table. Each reference has the child's key
    as ``row_id``, its ``column_name`` and its ``value`` cast to ``data_type``. Each table is read
    once.
    """
    parent_tables = list(dict.fromkeys(parents.values()))
    stack_args = ", ".join(
        f"{literal(column)}, CAST({quoted(column)} AS {data_type}), {parent_tables.index(parent)}"
        for column, parent in parents.items()
    )
    references = child.selectExpr(
        f"{quoted(child.columns[0])} AS row_id",
        f"stack({len(parents)}, {stack_args}) AS (column_name, value, parent)",
    )
    parent_keys = (
        select_key_as(table, "value").selectExpr(
            f"CAST(value AS {data_type}) AS value", f"{index} AS parent"
        )
        for index, table in enumerate(parent_tables)
    )
    return references.filter("value IS NOT NULL"), reduce(DataFrame.union, parent_keys)


def filter_valid_links(links: DataFrame, **parents: DataFrame) -> DataFrame:
    """Keep links whose foreign keys all exist in their parents, given as ``column=table``."""
    valid_links = links
    for column, parent in parents.items():
        valid_links = lookup_join(
            valid_links, select_key_as(parent, column), column, "semi"
        )
    return valid_links


def with_exists_flag(
    rows: DataFrame, column: str, parent: DataFrame, flag_column: str
) -> DataFrame:
    """Add a flag for whether ``column`` matches a key of ``parent``, whose keys must be unique."""
    parent_keys = select_key_as(parent, column).withColumn(flag_column, F.lit(True))
    joined = lookup_join(rows, parent_keys, column, "left")
    return joined.selectExpr(
        *map(quoted, rows.columns), f"{flag_column} IS NOT NULL AS {flag_column}"
    )


def asof_join(
    events: DataFrame, states: DataFrame, key: str, event_date: str, valid_from: str
) -> DataFrame:
    """Left join each event to its key's latest state with ``valid_from <= event_date``.

    ``states`` must have one row per key and date. The window runs over a key's distinct dates, so
    its size is bounded by the date range regardless of how many events the key has.
    """
    state_columns = [name for name in states.columns if name != key]
    event_keys = events.selectExpr(key, event_date)
    state_history = states.selectExpr(
        key,
        f"{valid_from} AS {event_date}",
        f"struct({', '.join(state_columns)}) AS _state",
    )
    timeline = state_history.unionByName(
        event_keys.distinct(), allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(event_date, F.isnull("_state"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_states = (
        timeline.dropna(subset=[key, event_date])
        .withColumn("_latest", F.last("_state", ignorenulls=True).over(running_window))
        .filter("_state IS NULL AND _latest IS NOT NULL")
        .selectExpr(key, event_date, "_latest.*")
    )
    return lookup_join(events, latest_states, [key, event_date], "left")


def _skew_join_key(
    facts: DataFrame, dimension: DataFrame, fact_key: str, dimension_key: str
) -> str:
    """Build a redundant equi-join condition that gives the join its own shuffle partitioning.

    Spark splits a skewed join only if no other operator relies on its shuffles. Without this extra
    key, the join would share them with an aggregation or another join on the same column, and its
    skewed partitions would not be split.
    """
    seed = zlib.crc32(" ".join(facts.columns + dimension.columns).encode())
    key_type = dict(facts.dtypes)[fact_key]
    return f"hash({seed}L, {quoted(fact_key)}) = hash({seed}L, try_cast({quoted(dimension_key)} AS {key_type}))"
