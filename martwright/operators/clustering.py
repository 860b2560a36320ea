"""Deterministic k-means for low-dimensional points with coordinates between 0 and 1.

The result of Spark ML's k-means depends on how the points are partitioned. Here randomness comes
from hashing the points and coordinates are summed as integers, so the same points always give the
same centres. Each iteration is one aggregation over all points, shared by several restarts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.sql_text import alias_expressions, quoted
from martwright.sources.scratch import checkpoint

NUM_RANDOM_VALUES = 2**53
NUM_RESTARTS = 8

# A restart has converged when an iteration improves explained variance by at most this fraction.
TOLERANCE = 1e-3

Centres = Sequence[Sequence[float]]


def fit_centres(
    points: DataFrame, columns: Sequence[str], k: int, seed: int
) -> np.ndarray:
    """Fit ``k`` centres, sorted ascending. Return fewer only if there are fewer distinct points."""
    axes = [f"x{axis}" for axis in range(len(columns))]
    weighted_points = checkpoint(
        points.select(*map(quoted, columns)).toDF(*axes).groupBy(*axes).count()
    )
    if weighted_points.rows <= k:
        return np.array(sorted(weighted_points.frame.select(*axes).collect()))

    active_centres = _init_centres(weighted_points.frame, axes, k, seed)
    results: dict[int, tuple[float, Centres]] = {}
    while active_centres:
        previous_centres = active_centres
        active_centres = {}
        for restart, (sizes, means) in _lloyd_step(
            weighted_points.frame, axes, previous_centres
        ).items():
            if len(sizes) < k and restart in results:
                continue
            explained_variance = sizes @ np.square(
                means - np.average(means, 0, sizes)
            ).sum(axis=1)
            if restart not in results or explained_variance > results[restart][0] * (
                1 + TOLERANCE
            ):
                active_centres[restart] = [
                    *means.tolist(),
                    *previous_centres[restart][len(sizes) :],
                ]
            results[restart] = explained_variance, sorted(
                map(list, previous_centres[restart])
            )
    return np.array(max(results.values())[1])


def nearest_centre(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return a column with the index of the centre closest to each row's point."""
    if not len(centres):
        return F.lit(0)
    centre_literals = [
        [f"{coord!r}D" for coord in centre] for centre in centres.tolist()
    ]
    return F.expr(
        _argmin_sql(_squared_distances_sql([*map(quoted, columns)], centre_literals))
    )


def _init_centres(
    points: DataFrame, axes: Sequence[str], k: int, seed: int
) -> dict[int, Centres]:
    """Choose initial centres by k-means++ weighted sampling (Arthur and Vassilvitskii, 2007)."""
    centres: dict[int, Centres] = dict.fromkeys(range(NUM_RESTARTS), [])
    axes_sql = ", ".join(axes)
    for centre_index in range(k):
        uniform = f"(pmod(xxhash64({seed}, restart, {centre_index}, {axes_sql}), {2**52}) + 0.5D) / {2**52}"
        sampling_key = (
            f"count * {'array_min(distances)' if centre_index else 1} / -ln({uniform})"
        )
        by_restart = _with_distances(points, axes, centres).groupBy("restart")
        for restart, sampled in by_restart.agg(
            *alias_expressions(winner=f"max(struct({sampling_key}, {axes_sql}))")
        ).collect():
            centres[restart] = [*centres[restart], sampled[1:]]
    return centres


def _lloyd_step(
    points: DataFrame, axes: Sequence[str], centres: Mapping[int, Centres]
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Run one Lloyd iteration and return each non-empty cluster's size and mean, per restart."""
    sums = {
        axis: f"sum(CAST(bigint({axis} * {NUM_RANDOM_VALUES}) AS decimal(17)) * count)"
        for axis in axes
    }
    clusters = (
        _with_distances(points, axes, centres)
        .groupBy("restart", *alias_expressions(cluster=_argmin_sql("distances")))
        .agg(*alias_expressions(size="sum(count)", **sums))
    )
    sizes = defaultdict(list)
    means = defaultdict(list)
    for restart, _, size, *totals in sorted(clusters.collect()):
        sizes[restart].append(size)
        means[restart].append(
            [int(total) / (size * NUM_RANDOM_VALUES) for total in totals]
        )
    return {
        restart: (np.array(sizes[restart]), np.array(means[restart]))
        for restart in sizes
    }


def _with_distances(
    points: DataFrame, axes: Sequence[str], centres: Mapping[int, Centres]
) -> DataFrame:
    """Return one row per point and ``restart``, with squared ``distances`` to its centres."""
    restart_structs = ", ".join(
        f"struct({restart}, array({', '.join(f'{coord!r}D' for centre in restart_centres for coord in centre)}))"
        for restart, restart_centres in centres.items()
    )
    coord_indices = np.arange(len(next(iter(centres.values()))) * len(axes)).reshape(
        -1, len(axes)
    )
    distances = _squared_distances_sql(
        axes, [[f"at[{index}]" for index in centre] for centre in coord_indices]
    )
    with_centres = points.selectExpr(
        "*", f"inline(array({restart_structs})) AS (restart, at)"
    )
    return with_centres.withColumn("distances", F.expr(distances))


def _squared_distances_sql(
    point: Sequence[str], centres: Sequence[Sequence[str]]
) -> str:
    squared_distances = (
        " + ".join(
            f"({x} - {coord}) * ({x} - {coord})" for x, coord in zip(point, centre)
        )
        for centre in centres
    )
    return f"array({', '.join(squared_distances)})"


def _argmin_sql(values: str) -> str:
    return f"int(array_position({values}, array_min({values}))) - 1"
