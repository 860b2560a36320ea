"""Deals enriched with property attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from martwright.estate.market import Deals, join_properties
from martwright.functions.addresses import (
    CHART_PREFIXES,
    OTHER_DISTRICT,
    extract_district_strict,
)
from martwright.functions.dates import quarter_number
from martwright.functions.sql_text import literal


def get_deals_with_district(
    transactions: Deals, properties: DataFrame, district_expr: Column
) -> DataFrame:
    """Inner join deals to the properties for which ``district_expr`` extracts a district.

    The district is extracted once per property before the join to avoid copying addresses to deals.
    """
    property_attrs = properties.select(
        "property_id", district_expr.alias("district"), "property_type", "area"
    )
    properties_with_district = property_attrs.filter(
        f"district != {literal(OTHER_DISTRICT)}"
    )
    return join_properties(transactions, properties_with_district)


def build_deal_facts(transactions: Deals, properties: DataFrame) -> DataFrame:
    """Build one fact row per deal with a known district, adding unit price and quarter."""
    return select_fact_columns(
        get_deals_with_district(
            transactions, properties, extract_district_strict("address")
        )
    )


def enrich_deals(transactions: Deals, properties: DataFrame) -> DataFrame:
    """Inner join deals to properties and select the columns needed by the mart and all charts.

    ``district`` uses the mart's address parsing rule and ``chart_district`` uses the box plot's.
    Each is null when its rule does not match.
    """
    district_exprs = {
        "district": extract_district_strict("address"),
        "chart_district": extract_district_strict("address", CHART_PREFIXES),
    }
    property_attrs = properties.withColumns(district_exprs).select(
        "property_id", "property_type", "area", *district_exprs
    )
    joined = join_properties(
        transactions, property_attrs.replace(OTHER_DISTRICT, None, list(district_exprs))
    )
    return joined.select(
        "transaction_id", "deal_date", "price", *property_attrs.columns
    )


def select_fact_columns(deals: DataFrame) -> DataFrame:
    """Project deals already joined to properties onto the ``build_deal_facts`` schema."""
    return deals.selectExpr(
        "transaction_id",
        "property_id",
        "district",
        "property_type",
        "price",
        "try_divide(price, area) AS price_per_sqm",
        "area",
        "deal_date",
    ).withColumn("quarter_num", quarter_number("deal_date"))
