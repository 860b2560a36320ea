"""Predefined real-estate queries over the raw tables in ``data_dir``.

Queries that run a job publish to scratch storage and return the job's output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from martwright.estate import (
    audits,
    boxplots,
    charts,
    deals,
    graph,
    listings,
    market,
    networks,
    ownership,
    price_mart,
    raw_layer,
)
from martwright.estate.tables import (
    EXCHANGE_NAMES,
    OWNERS,
    PRICES,
    PROPERTIES,
    TABLES,
    TRANSACTIONS,
)
from martwright.estate.valuation import predict_deal_prices
from martwright.functions.addresses import (
    CHART_PREFIXES,
    extract_district_lenient,
    extract_district_strict,
)
from martwright.functions.sql_text import literal, alias_expressions
from martwright.operators.checks import report_overflow
from martwright.operators.joins import lookup_join
from martwright.operators.triples import build_class_graph, class_instances
from martwright.sources.csv_files import read_csv, require_csv
from martwright.sources.csv_records import read_records
from martwright.sources.scratch import checkpoint, create_scratch_folder
from martwright.sources.tables import SCHEMAS, read_table, read_tables
from martwright.sources.warehouse import Namespace

# SQL expressions for the label, series and amount of each chart's plotted values.
PLOTTED_VALUES = {
    "top_priced_districts": ("district", "property_type", "double(avg_price_per_sqm)"),
    "quarterly_price_trend": (
        "string(quarter_start)",
        "property_type",
        "avg_price_per_sqm",
    ),
    "deals_by_property_type": ("property_type", "'total_deals'", "double(total_deals)"),
    "district_price_boxplot": (
        "district",
        """stack(5, 'whisker_low', whisker_low, 'q1', q1, 'median', median, 'q3', q3,
            'whisker_high', whisker_high)""",
    ),
}


def estate_class_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph's classes and the link count for each pair."""
    estate_graph = graph.EstateGraph.of_raw_tables(
        *read_tables(spark, data_dir, *TABLES)
    )
    return build_class_graph(spark, graph.VOCABULARY, estate_graph.link_counts())


def address_district_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each property's district using both the mart and chart address parsing rules."""
    return read_table(spark, data_dir, PROPERTIES).select(
        "property_id",
        extract_district_strict("address").alias("district_six"),
        extract_district_strict("address", CHART_PREFIXES).alias("district_three"),
    )


def address_district_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each property's district using lenient address parsing."""
    properties = read_table(spark, data_dir, PROPERTIES)
    return properties.select(
        "property_id", extract_district_lenient("address").alias("district")
    )


def deal_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal with its district, property type, unit price and quarter."""
    return deals.build_deal_facts(*market.read_market(spark, data_dir))


def deal_facts_bucketed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket both tables by property, then build the deal facts with a shuffle-free join."""
    bucketed_dir = create_scratch_folder(spark, "market")
    market.bucket_by_property(spark, data_dir, bucketed_dir)
    return deal_facts(spark, bucketed_dir)


def quarterly_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean unit prices and their percent changes by district, property type and quarter."""
    return price_mart.compute_quarterly_changes(deal_facts(spark, data_dir))


def top_priced_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 (district, property type) pairs by mean unit price.

    Pairs whose unit price overflows the mart's column type are excluded with a warning.
    """
    summary = checkpoint(
        price_mart.summarize_segments(deal_facts(spark, data_dir))
    ).frame
    overflow_count = summary.filter(
        "avg_price_per_sqm IS NULL AND too_large > 0"
    ).count()
    report_overflow(overflow_count, price_mart.TABLE, strict=False)
    return charts.top_priced_districts(summary)


def deals_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deals in the price mart by property type."""
    return charts.count_deals_by_property_type(
        price_mart.summarize_segments(deal_facts(spark, data_dir))
    )


def approx_district_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quartiles by district and property type."""
    return price_mart.estimate_quartiles(deal_facts(spark, data_dir))


def quarterly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market-wide mean unit price by quarter and property type."""
    return charts.compute_quarterly_price_trend(
        charts.get_deals_with_area(*market.read_market(spark, data_dir))
    )


def district_price_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of prices in the top ten districts by deal count."""
    return boxplots.compute_boxplot_stats(_read_chart_prices(spark, data_dir))


def district_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deals shown as outliers in the box plot."""
    return boxplots.find_outliers(_read_chart_prices(spark, data_dir))


def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the districts found by lenient address parsing."""
    return charts.compute_district_coverage(
        *_read_deals_and_properties(spark, data_dir)
    )


def predict_deal_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each deal's price using a model trained on deals before the test period."""
    return predict_deal_prices(*_read_deals_and_properties(spark, data_dir)).predictions


def price_history_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each listed price."""
    return listings.build_price_periods(read_table(spark, data_dir, PRICES))


def deal_vs_listed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deal's price with the listed price as of the deal date."""
    return listings.compare_deals_to_listings(
        *read_tables(spark, data_dir, TRANSACTIONS, PRICES)
    )


def property_owner_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per owner list entry, with its ownership share."""
    return ownership.get_owner_shares(*read_tables(spark, data_dir, PROPERTIES, OWNERS))


def owner_list_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each property's owners as canonical JSON and as an ID list."""
    return ownership.encode_owner_lists(read_table(spark, data_dir, PROPERTIES))


def owner_records_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format owner records for data exchange."""
    return ownership.format_exchange_records(read_table(spark, data_dir, OWNERS))


def owner_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and listed value of each owner's portfolio."""
    return ownership.summarize_portfolios(
        *read_tables(spark, data_dir, OWNERS, PROPERTIES, PRICES)
    )


def co_ownership_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the co-ownership graph."""
    return networks.find_co_ownership_groups(
        *read_tables(spark, data_dir, OWNERS, PROPERTIES)
    )


def deal_network_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's hop count from the top seller in the deal graph."""
    return networks.compute_hops_from_top_seller(
        *read_tables(spark, data_dir, OWNERS, TRANSACTIONS)
    )


def audit_estate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate key values."""
    return audits.find_duplicate_keys(_read_all_tables(spark, data_dir))


def audit_estate_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that reference an unknown property or owner."""
    return audits.find_foreign_key_violations(_read_all_tables(spark, data_dir))


def audit_ownership_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties with an invalid owner list."""
    return audits.audit_ownership(*read_tables(spark, data_dir, PROPERTIES, OWNERS))


def audit_deal_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deals whose seller has no title to the property or is also the buyer."""
    return audits.deal_party_problems(*_read_deals_and_properties(spark, data_dir))


def _read_deals_and_properties(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, TRANSACTIONS, PROPERTIES)


def _read_all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return dict(zip(TABLES, read_tables(spark, data_dir, *TABLES)))


def _read_chart_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    district = extract_district_strict("address", CHART_PREFIXES)
    return boxplots.get_district_prices(*market.read_market(spark, data_dir), district)
