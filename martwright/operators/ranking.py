"""Exact global ranking without an unpartitioned window, which would run in a single task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from martwright.functions.sql_text import alias_expressions
from martwright.sources.scratch import MaterializedFrame, checkpoint

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

# Bins per factor of e. This separates small values exactly, narrows any range at least 500-fold
# per pass and covers all 64-bit values with 45,000 bins, bounding the rows collected to the driver.
BIN_DENSITY = 512

# Number of low bits in monotonically_increasing_id() that hold the row's offset in its partition.
ROW_OFFSET_BITS = 33


@dataclass(frozen=True)
class _RankSearch:
    """Search state: the target key is at offset ``skip`` within the per-column ``bounds``."""

    skip: int
    bounds: tuple[tuple[int, int], ...]

    @property
    def finished(self) -> bool:
        return all(low == high for low, high in self.bounds)

    @property
    def condition(self) -> str:
        ranges = (
            f"k{i} BETWEEN {low}L AND {high}L"
            for i, (low, high) in enumerate(self.bounds)
        )
        return f"({' AND '.join(ranges)})"

    @property
    def bin(self) -> str:
        """SQL for the log-scale bin index of the first column whose bounds have not converged."""
        i = next(i for i, (low, high) in enumerate(self.bounds) if low < high)
        low, high = self.bounds[i]
        offset = f"double(k{i} - ({0 if low < 0 <= high else low}L))"
        return f"int(signum({offset}) * log1p(abs({offset})) * {BIN_DENSITY})"

    def narrowed(self, bins: Iterable[Row]) -> _RankSearch:
        skip = self.skip
        for bin_stats in sorted(bins, key=lambda row: row.bin):
            if skip < bin_stats.rows:
                return _RankSearch(skip, tuple(zip(bin_stats.lows, bin_stats.highs)))
            skip -= bin_stats.rows
        raise IndexError("the table has no row of that rank")


def keys_at_ranks(
    df: DataFrame, order: Sequence[str], ranks: Sequence[int]
) -> list[tuple[int, ...]]:
    """Return the sort keys at the given zero-based ranks without sorting or shuffling rows.

    ``order`` lists non-null integer SQL expressions. Each pass builds a histogram of the remaining
    candidates and keeps the bin that contains the rank, so ties add no cost. This usually takes two
    or three passes, so ``df`` should be materialized.
    """
    keys = df.selectExpr(
        *(f"bigint({column}) AS k{i}" for i, column in enumerate(order))
    )
    aggregates = alias_expressions(
        rows="count(*)",
        lows=f"array({', '.join(f'min({name})' for name in keys.columns)})",
        highs=f"array({', '.join(f'max({name})' for name in keys.columns)})",
    )
    searches = [
        _RankSearch(rank, ((LONG_MIN, LONG_MAX),) * len(order)) for rank in ranks
    ]
    while pending := {
        search.bounds: search for search in searches if not search.finished
    }:
        # Distinct bounds come from disjoint bins, so a row matches at most one CASE branch.
        cases = " ".join(
            f"WHEN {search.condition} THEN struct({region} AS region, {search.bin} AS bin)"
            for region, search in enumerate(pending.values())
        )
        bins = (
            keys.filter(" OR ".join(search.condition for search in pending.values()))
            .withColumn("place", F.expr(f"CASE {cases} END"))
            .groupBy("place.region", "place.bin")
            .agg(*aggregates)
            .collect()
        )
        regions = list(pending)
        searches = [
            (
                search
                if search.finished
                else search.narrowed(
                    row for row in bins if regions[row.region] == search.bounds
                )
            )
            for search in searches
        ]
    return [tuple(low for low, _ in search.bounds) for search in searches]


def rank_group(
    table: MaterializedFrame, order: Sequence[str], cumulative_sizes: Sequence[int]
) -> Column:
    """Return each row's zero-based group when the sorted table is split at ``cumulative_sizes``.

    Rows that tie with the last row of a group stay in that group.
    """
    if not table.rows:
        return F.lit(0)
    boundary_keys = keys_at_ranks(
        table.frame, order, [size - 1 for size in cumulative_sizes]
    )
    return F.expr(
        " + ".join(
            ["0", *(f"int({_sorts_after_sql(order, key)})" for key in boundary_keys)]
        )
    )


def ntile(table: MaterializedFrame, order: Sequence[str], num_tiles: int) -> Column:
    """Compute a global ``ntile(num_tiles)``. ``order`` must have no ties."""
    tile_size, remainder = divmod(table.rows, num_tiles)
    cumulative_sizes = [
        tile * tile_size + min(tile, remainder) for tile in range(1, num_tiles)
    ]
    return rank_group(table, order, cumulative_sizes) + 1


def percent_rank_band(
    table: MaterializedFrame, column: str, thresholds: Sequence[float]
) -> Column:
    """Count the ``thresholds`` each row's ``percent_rank()`` by ``column`` exceeds, nulls last."""
    cumulative_sizes = [
        int(threshold * (table.rows - 1)) + 1 for threshold in thresholds
    ]
    return rank_group(
        table,
        [f"coalesce({column}, {LONG_MAX}L)", f"int(isnull({column}))"],
        cumulative_sizes,
    )


def with_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    output_column: str,
    data_type: str = "bigint",
) -> MaterializedFrame:
    """Add a global row number starting at 1.

    The table is range partitioned and sorted, and a row's number is its position in its partition
    plus the sizes of the preceding partitions. Sampling the range boundaries recomputes ``df`` from
    its last shuffle, so materialize it first if that is expensive.
    """
    sorted_table = checkpoint(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = f"int(shiftright(_id, {ROW_OFFSET_BITS}))"
    preceding_partitions = range(
        sorted_table.frame._jdf.queryExecution().toRdd().getNumPartitions() - 1
    )
    partition_sizes = (
        dict(sorted_table.frame.groupBy(F.expr(partition_id)).count().collect())
        if preceding_partitions
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in preceding_partitions), initial=1
    )
    partition_offset = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    row_number = F.expr(f"{partition_offset} + (_id & {2**ROW_OFFSET_BITS - 1})")
    return MaterializedFrame(
        sorted_table.frame.withColumn(output_column, row_number.cast(data_type)).drop(
            "_id"
        ),
        sorted_table.rows,
    )


def keep_largest_groups(df: DataFrame, key: str, num_groups: int) -> DataFrame:
    """Keep the rows of the ``num_groups`` most frequent non-null keys.

    Ties are broken by ascending key. ``df`` is read twice.
    """
    group_sizes = df.dropna(subset=[key]).groupBy(key).count()
    largest_groups = group_sizes.orderBy(F.desc("count"), key).take(num_groups)
    return df.filter(F.col(key).isin([row[key] for row in largest_groups]))


def with_sort_order(report: DataFrame, *order: Column | str) -> DataFrame:
    """Add a one-based ``sort_order`` column so that a stored report keeps its row order."""
    return with_row_number(report, order, "sort_order", "int").frame


def _sorts_after_sql(order: Sequence[str], key: Sequence[int]) -> str:
    """Build a SQL predicate that matches rows sorting after ``key``."""
    condition = "false"
    for column, value in reversed(list(zip(order, key))):
        condition = f"({column} > {value}L OR ({column} = {value}L AND {condition}))"
    return condition
