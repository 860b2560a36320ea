"""Exact quantiles and percent ranks for groups too large for a single task.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. Here integers
are bucketed into bands by their square root. The band counts show which bands contain the target
positions, and only those are sorted. For values up to V, a group has about sqrt(V) / 16 bands of at
most 64 * sqrt(V) distinct values each, so no window grows with the row count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from martwright.functions.sql_text import alias_expressions, quoted
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import keys_at_ranks
from martwright.sources.scratch import MaterializedFrame, checkpoint

ROOTS_PER_BAND = 32


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of an integer column for each group.

    ``quantiles`` maps each output column to its quantile. Groups with only null values are
    omitted. ``df`` is read twice.
    """
    keys_sql = ", ".join(map(quoted, keys))
    quoted_column = quoted(column)
    banded = df.filter(f"{quoted_column} IS NOT NULL").selectExpr(
        *map(quoted, keys), f"{quoted_column} AS _value", _band_sql(quoted_column)
    )
    positions = {
        name: f"({quantile}D * (_total - 1))" for name, quantile in quantiles.items()
    }
    contains_position = " OR ".join(
        f"(_before <= ceil({position}) AND floor({position}) < _before + count)"
        for position in positions.values()
    )
    target_bands = checkpoint(
        banded.groupBy(*keys, "_band")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER (PARTITION BY {keys_sql} ORDER BY _band) - count AS _before",
            f"sum(count) OVER (PARTITION BY {keys_sql}) AS _total",
        )
        .filter(contains_position)
        .drop("count")
    )
    candidates = lookup_join(banded, target_bands, [*keys, "_band"], nulls_match=True)
    running_count = f"sum(count) OVER (PARTITION BY {keys_sql}, _band ORDER BY _value)"
    return (
        candidates.groupBy(*keys, "_band", "_before", "_total", "_value")
        .count()
        .repartition(*keys)
        .selectExpr("*", f"_before + {running_count} AS _through")
        .groupBy(*keys)
        .agg(
            *alias_expressions(
                **{
                    name: _interpolation_sql(position)
                    for name, position in positions.items()
                }
            )
        )
    )


def exact_median(df: DataFrame, value_sql: str) -> float | None:
    """Return the median of a non-negative SQL expression, or None if it has no non-null values.

    Each float is split into an integer exponent and mantissa, which preserves the sort order.
    """
    values = df.selectExpr(f"double({value_sql}) AS x").dropna()
    values = values.selectExpr(f"least(x, {2.0**1023}D) AS x")
    row_count = values.count()
    if not row_count:
        return None
    exponent = "if(x > 0, floor(log2(x)), -1074)"
    order = [exponent, f"x / pow(2, {exponent}) * {2**54}"]
    middle_keys = keys_at_ranks(values, order, [(row_count - 1) // 2, row_count // 2])
    return sum(math.ldexp(mantissa, power - 55) for power, mantissa in middle_keys)


def with_percent_rank(
    table: MaterializedFrame, column: str, output_column: str
) -> DataFrame:
    """Add a global ``percent_rank()`` ordered by an integer column, with nulls last."""
    quoted_column = quoted(column)
    counts = checkpoint(
        table.frame.groupBy(column).count().selectExpr("*", _band_sql(quoted_column))
    )
    band_offsets = (
        counts.frame.groupBy("_band")
        .agg(*alias_expressions(size="sum(count)"))
        .selectExpr(
            "_band", "sum(size) OVER (ORDER BY _band NULLS LAST) - size AS _before"
        )
    )
    preceding_count = f"_before + sum(count) OVER (PARTITION BY _band ORDER BY {quoted_column}) - count"
    ranks = lookup_join(
        counts.frame,
        band_offsets,
        "_band",
        dimension_rows=counts.rows,
        nulls_match=True,
    ).selectExpr(
        quoted_column,
        f"({preceding_count}) / {max(table.rows - 1, 1)} AS {quoted(output_column)}",
    )
    return lookup_join(
        table.frame, ranks, column, dimension_rows=counts.rows, nulls_match=True
    )


def _band_sql(value_sql: str) -> str:
    return f"bigint(signum({value_sql}) * sqrt(abs(double({value_sql}))) / {ROOTS_PER_BAND}) AS _band"


def _interpolation_sql(position: str) -> str:
    lower = f"double(min(if(_through > floor({position}), _value, NULL)))"
    upper = f"double(min(if(_through > ceil({position}), _value, NULL)))"
    return f"{lower} + ({upper} - {lower}) * max({position} % 1)"
