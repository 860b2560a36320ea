"""Algorithms on undirected graphs, given as two-column edge lists of integer node ids."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.sql_text import alias_expressions
from martwright.operators.joins import fits_broadcast, lookup_join
from martwright.session import settings
from martwright.sources.frames import RowCounter
from martwright.sources.scratch import (
    MaterializedFrame,
    checkpoint,
    delete_materialized,
    materialize,
)

# Number of pointers a node follows beyond its own during leader selection.
WALK_STEPS = 2

RELAXATIONS_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node``, its ``component`` (the smallest node id) and ``size``.

    The graph is contracted until no edges remain. With new random priorities in every iteration
    (Boegeholz, Brand and Todor, 2020) it shrinks geometrically whatever its shape, so even a long
    chain takes a logarithmic number of increasingly cheap iterations.
    """
    remaining_edges = checkpoint(_simplify_edges(edges))
    contractions: list[MaterializedFrame] = []
    while remaining_edges.rows:
        leaders = _choose_leaders(remaining_edges.frame, seed=len(contractions))
        contractions.append(leaders)
        remaining_edges = materialize(
            _simplify_edges(_relabel_nodes(remaining_edges.frame, leaders, "a", "b"))
        )
    if not contractions:
        return remaining_edges.frame.selectExpr(
            "a AS node", "b AS component", "0L AS size"
        )

    # Propagate labels in reverse order so that each join is only as large as its contraction.
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = checkpoint(_relabel_nodes(contraction.frame, labels, "leader"))
    components = labels.frame.groupBy("leader").agg(
        *alias_expressions(component="min(node)", size="count(*)")
    )
    return lookup_join(
        labels.frame, components, "leader", dimension_rows=labels.rows
    ).drop("leader")


def hop_distances(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Return each reachable ``node`` and its distance in ``hops`` from the nearest ``start`` node.

    Chains of degree-2 nodes are first contracted into weighted edges, so a chain costs the
    logarithm of its length. The search has no depth limit and takes one iteration per junction on
    the longest path.
    """
    links = _symmetrize_edges(materialize(_simplify_edges(edges)).frame)
    source_nodes = checkpoint(start.toDF("node").distinct())
    endpoints = _find_chain_endpoints(links, source_nodes.frame)
    chains = endpoints.groupBy("node").agg(
        *alias_expressions(a="min(end)", b="max(end)", length="sum(length)")
    )
    symmetrize_sql = "stack(2, a, b, length, b, a, length) AS (node, neighbour, length)"
    contracted_links = chains.drop("node").distinct().selectExpr(symmetrize_sql)
    unit_links = lookup_join(links, chains.select("node"), "node", "anti").selectExpr(
        "*", "1L"
    )
    junction_distances = _shortest_paths(
        contracted_links.union(unit_links), source_nodes
    )
    interior_distances = lookup_join(
        endpoints, junction_distances.toDF("end", "hops"), "end"
    ).selectExpr("node", "hops + length")
    return (
        junction_distances.union(interior_distances)
        .groupBy("node")
        .agg(*alias_expressions(hops="int(min(hops))"))
    )


def _find_chain_endpoints(links: DataFrame, source_nodes: DataFrame) -> DataFrame:
    """Return the chain ``end`` and ``length`` to it, in both directions, per interior ``node``.

    Uses pointer jumping. Each walk heads away from the neighbour in ``behind``. If it ends on an
    interior node, it is extended by that node's own walk, doubling its length in every iteration.
    """
    neighbour_aggregates = alias_expressions(
        degree="count(*)", a="min(neighbour)", b="max(neighbour)"
    )
    interior_nodes = (
        links.groupBy("node")
        .agg(*neighbour_aggregates)
        .filter("degree = 2")
        .join(source_nodes, "node", "anti")
    )
    initial_walks = interior_nodes.selectExpr(
        "node", "stack(2, a, b, b, a) AS (behind, end)", "node AS last", "1L AS length"
    )
    active = materialize(initial_walks)
    completed = active.frame.limit(0)
    while active.rows:
        extensions = active.frame.union(completed).toDF(
            "end", "last", "next_end", "next_last", "more"
        )
        joined, active_count = _materialize_with_metric(
            active.frame.join(extensions, ["end", "last"], "left"), "count(more)"
        )
        completed = completed.union(
            joined.frame.filter("more IS NULL").select(*initial_walks.columns)
        )
        extended = joined.frame.filter("more IS NOT NULL").selectExpr(
            "node",
            "behind",
            "next_end AS end",
            "next_last AS last",
            "length + more AS length",
        )
        previous_count = active.rows
        active = MaterializedFrame(extended, active_count)
        # If no walk completed, the remaining ones are on isolated cycles and would never end.
        if active.rows == previous_count:
            break
    return completed.select("node", "end", "length")


def _shortest_paths(links: DataFrame, source_nodes: MaterializedFrame) -> DataFrame:
    """Return ``node`` and ``hops`` for every distance update, over edges weighted by ``length``.

    The edges are materialized once, and each iteration joins only the frontier to them. Nodes at or
    below the minimum frontier distance cannot improve and are settled. Their edges are pruned
    whenever the number of relaxations reaches half the stored edge count. A node is evicted from
    the working table once no edge is long enough to lead back to it, so that table holds only the
    last few levels.
    """
    stored_links, max_length = _materialize_with_metric(
        links, "coalesce(max(length), 0)"
    )
    initial_distances = source_nodes.frame.selectExpr(
        "bigint(node) AS node", "0L AS hops", "true AS fresh"
    )
    distances = initial_distances
    frontier_size = source_nodes.rows
    min_hops = 0
    relaxations_since_prune = 0
    step_paths = []

    def read_distance_updates() -> DataFrame:
        saved_distances = links.sparkSession.read.schema(
            initial_distances.schema
        ).parquet(*step_paths)
        return initial_distances.union(saved_distances).filter("fresh").drop("fresh")

    while frontier_size:
        recent_distances = distances.filter(f"hops >= {min_hops - max_length}")
        step, (frontier_size, next_min_hops, relaxations) = _pass_on(
            stored_links, recent_distances, frontier_size
        )
        step_paths.append(step.folder)
        relaxations_since_prune += relaxations
        if frontier_size and 2 * relaxations_since_prune >= stored_links.rows:
            settled_nodes = (
                read_distance_updates().filter(f"hops <= {min_hops}").select("node")
            )
            previous_links = stored_links
            stored_links = materialize(
                lookup_join(stored_links.frame, settled_nodes, "node", "anti")
            )
            delete_materialized(previous_links)
            relaxations_since_prune = 0
        distances, min_hops = step.frame, next_min_hops
    return read_distance_updates()


def _pass_on(
    links: MaterializedFrame, distances: DataFrame, fresh: int
) -> tuple[MaterializedFrame, list[int]]:
    """Relax the frontier's edges and return the updated distances. ``fresh`` is the frontier size.

    Also returns the new frontier's size, its minimum distance and the number of relaxations.
    """
    frontier = distances.filter("fresh").select("node", "hops")
    frontier_links = lookup_join(links.frame, frontier, "node", dimension_rows=fresh)
    aggregates = alias_expressions(
        hops="min(hops)",
        fresh="NOT min(hops) <=> min(so_far)",
        offers="count_if(so_far IS NULL)",
    )
    updated_distances = (
        distances.selectExpr("node", "hops", "hops AS so_far")
        .union(frontier_links.selectExpr("neighbour", "hops + length", "NULL"))
        .groupBy("node")
        .agg(*aggregates)
    )
    metrics_sql = "array(count_if(fresh), min(if(fresh, hops, NULL)), sum(offers))"
    # Disable AQE for a broadcast join: there is no skew to fix, and each query stage costs a job.
    non_adaptive_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(links.rows // RELAXATIONS_PER_TASK + 1),
    }
    with settings(
        frontier.sparkSession,
        non_adaptive_conf if fits_broadcast(frontier, fresh) else {},
    ):
        return _materialize_with_metric(updated_distances, metrics_sql)


def _materialize_with_metric(
    df: DataFrame, metric_sql: str
) -> tuple[MaterializedFrame, Any]:
    """Materialize ``df`` and return it with a SQL aggregate computed during the write."""
    counter = RowCounter(df, metric_sql)
    materialized = materialize(counter.frame)
    return materialized, counter.total(materialized.frame)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, dropping self-loops and edges with a null endpoint."""
    valid_edges = edges.toDF("a", "b").filter("a != b")
    return valid_edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def _choose_leaders(edges: DataFrame, seed: int) -> MaterializedFrame:
    """Assign each node a nearby ``leader``; nodes with the same leader are merged."""

    def priority_sql(column: str) -> str:
        return f"xxhash64({seed}, {column})"

    # Each node points to a neighbour, never itself, so all leaves of a hub merge in one iteration.
    pointers = checkpoint(
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr(f"min_by(neighbour, {priority_sql('neighbour')}) AS leader"))
    )
    # Pick the node with the lowest hash on the walk, so nodes pointing at each other share a leader.
    leader_sql = (
        f"if({priority_sql('next')} < {priority_sql('leader')}, next, leader) AS leader"
    )
    walks = pointers.frame.selectExpr("*", "leader AS next")
    for _ in range(WALK_STEPS):
        walks = _relabel_nodes(walks, pointers, "next").selectExpr(
            "node", leader_sql, "next"
        )
    return checkpoint(walks.drop("next"))


def _relabel_nodes(
    rows: DataFrame, leaders: MaterializedFrame, *columns: str
) -> DataFrame:
    """Replace each node id in ``columns`` with its leader, if it has one."""
    relabelled = rows
    for column in columns:
        leader_lookup = leaders.frame.toDF(column, "_leader")
        joined = lookup_join(
            relabelled, leader_lookup, column, "left", dimension_rows=leaders.rows
        )
        relabel_sql = f"coalesce(_leader, {column}) AS {column}"
        relabelled = joined.selectExpr(
            *(relabel_sql if name == column else name for name in rows.columns)
        )
    return relabelled
