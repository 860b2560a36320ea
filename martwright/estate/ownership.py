"""Ownership datasets derived from the owner lists in the properties table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.estate.graph import OWNER
from martwright.estate.listings import get_current_prices
from martwright.functions.owner_lists import (
    join_id_list,
    owners_from_json,
    owners_to_json,
    split_id_list,
)
from martwright.functions.sql_text import alias_expressions
from martwright.functions.text import (
    entity_id,
    passport,
    to_single_line,
    spaces_to_underscores,
)
from martwright.operators.joins import lookup_join


def explode_owner_lists(properties: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each parseable owner list into one row per entry, keeping ``extra_columns``."""
    entries = properties.select("*", F.posexplode(owners_from_json("owner_info")))
    return entries.selectExpr(
        "property_id", "pos + 1 AS entry_no", "col.*", *extra_columns
    )


def get_owner_shares(properties: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the raw owner list entries, with the name of each owner found in ``owners``."""
    owner_names = owners.selectExpr("owner_id", "full_name", "true AS owner_known")
    return lookup_join(
        explode_owner_lists(properties), owner_names, "owner_id", "left"
    ).fillna(False)


def encode_owner_lists(properties: DataFrame) -> DataFrame:
    """Serialize each list's valid entries as comma-separated IDs and JSON, sorted by owner ID.

    Duplicate owners are merged by summing their shares, rounded to two decimal places. Each list
    is already in a single row, so it is merged there using runs of equal IDs in the sorted array.
    """
    valid_entries_sql = "sort_array(filter(listed, e -> e.owner_id IS NOT NULL AND e.share IS NOT NULL))"
    same_owner_sql = "e.owner_id = get(entries, i - 1).owner_id"
    run_starts_sql = f"transform(entries, (e, i) -> if({same_owner_sql}, NULL, i))"
    run_entries_sql = (
        "slice(entries, start + 1, coalesce(get(starts, n + 1), size(entries)) - start)"
    )
    share_sum_sql = f"aggregate({run_entries_sql}, 0D, (total, e) -> total + e.share)"
    # Shares too large for the decimal type need no rounding, and JSON cannot represent infinity.
    formatted_share_sql = """CASE WHEN abs(share) < 1e25 THEN string(round(CAST(share AS decimal(38, 12)), 2))
        WHEN abs(share) < double('inf') THEN format_string('%.2f', share) ELSE 'null' END"""
    merged_owners_sql = f"""transform(starts, (start, n) -> struct(
        entries[start].owner_id AS owner_id,
        transform(array({share_sum_sql}), share -> {formatted_share_sql})[0] AS share))"""
    return (
        properties.withColumn("listed", owners_from_json("owner_info"))
        .selectExpr(
            "property_id",
            f"explode(filter(array({valid_entries_sql}), l -> size(l) > 0)) AS entries",
        )
        .selectExpr("*", f"array_compact({run_starts_sql}) AS starts")
        .selectExpr("property_id", f"{merged_owners_sql} AS owners")
        .select(
            "property_id",
            F.size("owners").alias("owner_count"),
            join_id_list(F.col("owners.owner_id")).alias("owner_ids"),
            owners_to_json("owners").alias("owner_json"),
        )
    )


def build_links_from_id_lists(properties: DataFrame, owners: DataFrame) -> DataFrame:
    """Explode comma-separated ``owner_ids`` into known owners with their first list position."""
    listed_owners = (
        properties.select("property_id", split_id_list("owner_ids").alias("ids"))
        .selectExpr("*", "explode(array_distinct(ids)) AS owner_id")
        .selectExpr(
            "property_id", "owner_id", "int(array_position(ids, owner_id)) AS list_no"
        )
    )
    return lookup_join(
        listed_owners, owners.selectExpr("owner_id", "full_name"), "owner_id"
    )


def format_exchange_records(owners: DataFrame) -> DataFrame:
    """Format owners for export with graph IDs, a passport string and a single-line address."""
    return owners.select(
        "owner_id",
        entity_id(OWNER, "owner_id").alias("entity_id"),
        entity_id(OWNER, spaces_to_underscores("full_name")).alias("name_id"),
        passport("passport_series", "passport_number").alias("passport"),
        to_single_line("address").alias("address_line"),
    )


def summarize_portfolios(
    owners: DataFrame, properties: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute each owner's property count and share-weighted area and current listed value."""
    properties_with_price = properties.join(
        get_current_prices(history), "property_id", "left"
    )
    portfolio_totals = (
        explode_owner_lists(properties_with_price, "area", "new_price")
        .groupBy("owner_id")
        .agg(
            *alias_expressions(
                property_count="count(DISTINCT property_id)",
                owned_area="sum(share * area)",
                listed_value="sum(share * new_price)",
            )
        )
    )
    return (
        owners.select("owner_id").join(portfolio_totals, "owner_id", "left").fillna(0)
    )
