"""Compare the owner network queries with a reference breadth-first search in Python."""

from collections import Counter

from martwright.estate import queries, sql
from tests import brute_force
from tests.support import assert_same_rows, run_sql


def owner_ids(data_dir):
    return [owner[0] for owner in run_sql("FROM estate_owners", data_dir).fetchall()]


def test_co_ownership_groups_match_connected_components(spark, data_dir):
    graph = brute_force.build_adjacency(run_sql(sql.CO_OWNERS, data_dir).fetchall())
    expected = brute_force.components(graph, owner_ids(data_dir))
    assert_same_rows(queries.co_ownership_groups(spark, data_dir).collect(), expected)


def test_hops_match_bfs_distances_from_top_seller(spark, data_dir):
    deals = run_sql(sql.DEAL_PARTIES, data_dir).fetchall()
    sale_counts = Counter(seller for seller, _ in deals)
    top_seller = min(
        sale_counts, key=lambda seller: (-sale_counts[seller], seller), default=None
    )
    hops = brute_force.bfs_distances(brute_force.build_adjacency(deals), top_seller)
    expected = [(owner, hops.get(owner)) for owner in owner_ids(data_dir)]
    assert_same_rows(queries.deal_network_hops(spark, data_dir).collect(), expected)
