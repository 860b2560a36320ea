"""Tests for connected components and hop distances against breadth-first search in Python."""

import random

import pytest

from martwright.operators import graphs
from martwright.sources.frames import create_small_df
from tests import brute_force
from tests.support import assert_same_rows, rows

EDGE_SCHEMA = "source bigint, target bigint"


def make_irregular_graph():
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(110)]
    return [*edges, *edges[:9], (None, 1), (500, 500), (-(2**63), 2**63 - 1)]


@pytest.mark.usefixtures("no_broadcast")
def test_components_match_bfs_on_random_graph_with_hub(spark):
    edges = make_irregular_graph() + [(1000, leaf) for leaf in range(1001, 3000)]
    graph = brute_force.build_adjacency(edges)
    actual = graphs.connected_components(create_small_df(spark, edges, EDGE_SCHEMA))
    assert_same_rows(actual.collect(), brute_force.components(graph, list(graph)))


def test_long_chain_converges_in_few_iterations_with_bounded_size_estimates(
    spark, monkeypatch
):
    size_checks = []
    choose_leaders = graphs._choose_leaders

    def choose_leaders_spy(edges, seed):
        size_checks.append(
            edges._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1e7
        )
        return choose_leaders(edges, seed)

    monkeypatch.setattr(graphs, "_choose_leaders", choose_leaders_spy)
    actual = graphs.connected_components(spark.range(2000).selectExpr("id", "id + 1"))
    assert rows(actual) == [(node, 0, 2001) for node in range(2001)]
    assert len(size_checks) <= 11 and all(size_checks)


def test_graph_with_only_self_loops_has_no_components(spark):
    assert (
        rows(graphs.connected_components(create_small_df(spark, [(1, 1)], EDGE_SCHEMA)))
        == []
    )


def check_distances_and_count_jobs(spark, edges, start):
    """Assert that hop distances from ``start`` match BFS and return the Spark job count."""
    scheduler = spark._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    actual = graphs.hop_distances(
        create_small_df(spark, edges, EDGE_SCHEMA), spark.range(start, start + 1)
    )
    expected = brute_force.bfs_distances(brute_force.build_adjacency(edges), start)
    assert rows(actual) == sorted(expected.items())
    return scheduler.numTotalJobs() - jobs_before


def test_distances_cover_exactly_the_reachable_nodes(spark):
    check_distances_and_count_jobs(
        spark, make_irregular_graph(), start=make_irregular_graph()[0][0]
    )


def test_long_chain_with_hub_and_cycles_runs_far_fewer_jobs_than_hops(spark):
    chain = [(i, i + 1) for i in range(500)]
    hub = [(500, leaf) for leaf in range(1000, 1300)]
    shortcut = [(100, 600), (600, 601), (601, 130)]
    cycles = [(500, 700), (700, 701), (701, 500), (800, 801), (801, 802), (802, 800)]
    assert (
        check_distances_and_count_jobs(spark, chain + hub + shortcut + cycles, start=3)
        < 130
    )


def make_ladder_graph(num_rungs):
    rail_edges = [(node, node + 2) for node in range(2 * num_rungs - 2)]
    return rail_edges + [(2 * rung, 2 * rung + 1) for rung in range(num_rungs)]


def test_ladder_graph_runs_few_jobs_per_hop_and_prunes_edges(spark, monkeypatch):
    baseline_jobs = check_distances_and_count_jobs(spark, make_ladder_graph(6), start=0)
    edges_read = []
    rows_written = []
    propagate = graphs._pass_on

    def propagate_spy(edges, *args):
        step, progress = propagate(edges, *args)
        edges_read.append(edges.rows)
        rows_written.append(step.rows)
        return step, progress

    monkeypatch.setattr(graphs, "_pass_on", propagate_spy)
    assert (
        check_distances_and_count_jobs(spark, make_ladder_graph(26), start=0)
        - baseline_jobs
        <= 2.5 * 20
    )
    assert (
        edges_read == sorted(edges_read, reverse=True)
        and 3 <= len(set(edges_read)) <= 7
    )
    assert max(rows_written) < 52 / 4


@pytest.mark.usefixtures("no_broadcast")
def test_shorter_path_replaces_long_edge_without_broadcast(spark):
    long_path = [(0, 100), *((i, i + 1) for i in range(100, 106)), (106, 6)]
    check_distances_and_count_jobs(spark, make_ladder_graph(6) + long_path, start=0)
