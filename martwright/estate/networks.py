"""Graph analysis of owners connected by co-ownership or by deals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.estate.ownership import explode_owner_lists
from martwright.operators.graphs import connected_components, hop_distances
from martwright.operators.joins import filter_valid_links
from martwright.sources.scratch import checkpoint


def find_co_ownership_groups(owners: DataFrame, properties: DataFrame) -> DataFrame:
    """Return the ID and size of each owner's connected component in the co-ownership graph."""
    holdings = filter_valid_links(explode_owner_lists(properties), owner_id=owners)
    # Linking each owner to the property's lowest owner ID gives the same components as all pairs.
    edges = holdings.selectExpr(
        "owner_id", "min(owner_id) OVER (PARTITION BY property_id) AS first"
    )
    components = connected_components(edges).withColumnRenamed("node", "owner_id")
    return owners.join(components, "owner_id", "left").selectExpr(
        "owner_id",
        "coalesce(component, owner_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def compute_hops_from_top_seller(
    owners: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each owner's hop distance from the seller with the most deals; null if unreachable."""
    parties = transactions.filter("seller_id != buyer_id").selectExpr(
        "seller_id", "buyer_id"
    )
    edges = checkpoint(
        filter_valid_links(parties, seller_id=owners, buyer_id=owners)
    ).frame
    top_seller = (
        edges.groupBy("seller_id")
        .count()
        .orderBy(F.desc("count"), "seller_id")
        .limit(1)
    )
    distances = hop_distances(edges, top_seller.drop("count")).withColumnRenamed(
        "node", "owner_id"
    )
    return owners.select("owner_id").join(distances, "owner_id", "left")
