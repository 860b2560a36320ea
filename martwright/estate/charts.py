"""Datasets for the market charts. Rendering is left to a reporting tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.estate.deals import get_deals_with_district
from martwright.estate.market import Deals, join_properties
from martwright.functions.addresses import extract_district_lenient
from martwright.functions.dates import quarter_start
from martwright.functions.sql_text import alias_expressions
from martwright.operators.ranking import with_sort_order
from martwright.sources.scratch import checkpoint

TREND_KEY = ("quarter_start", "property_type")
MEAN_UNIT_PRICE_SQL = "try_divide(unit_price_sum, priced_deals) AS avg_price_per_sqm"


def top_priced_districts(mart: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top segments by price per square metre, each with its ratio to the maximum."""
    sort_columns = (F.desc("avg_price_per_sqm"), "district", "property_type")
    max_price_sql = "double(max(avg_price_per_sqm) OVER ())"
    return (
        mart.filter("avg_price_per_sqm IS NOT NULL")
        .orderBy(*sort_columns)
        .limit(limit)
        .select(
            F.row_number().over(Window.orderBy(*sort_columns)).alias("price_rank"),
            "district",
            "property_type",
            "avg_price_per_sqm",
            "total_deals",
            F.expr(
                f"try_divide(double(avg_price_per_sqm), {max_price_sql}) AS ratio_to_max"
            ),
        )
    )


def count_deals_by_property_type(mart: DataFrame) -> DataFrame:
    """Sum the mart's deal counts by property type and rank them in descending order."""
    counts = mart.groupBy("property_type").agg(
        F.expr("sum(total_deals) AS total_deals")
    )
    return with_sort_order(counts, F.desc("total_deals"), "property_type")


def get_deals_with_area(transactions: Deals, properties: DataFrame) -> DataFrame:
    """Inner join deals to properties to add the property type and area."""
    property_areas = properties.select("property_id", "property_type", "area")
    return join_properties(transactions, property_areas)


def aggregate_trend_totals(deals: DataFrame) -> DataFrame:
    """Aggregate ``get_deals_with_area`` output into counts and sums by quarter and property type.

    Only deals with a date and a positive area are included.
    """
    return (
        deals.filter("deal_date IS NOT NULL AND area > 0")
        .groupBy(quarter_start("deal_date").alias("quarter_start"), "property_type")
        .agg(
            *alias_expressions(
                deal_count="count(*)",
                priced_deals="count(price)",
                unit_price_sum="sum(price / area)",
            )
        )
    )


def compute_quarterly_price_trend(deals: DataFrame) -> DataFrame:
    """Compute mean price per square metre by quarter and property type, regardless of address."""
    return aggregate_trend_totals(deals).selectExpr(*TREND_KEY, MEAN_UNIT_PRICE_SQL)


def compute_district_coverage(
    transactions: DataFrame, properties: DataFrame, top: int = 10, examples: int = 15
) -> DataFrame:
    """Count deals per district using lenient address parsing.

    Flag the ``top`` districts by deal count and the first ``examples`` districts by name.
    """
    counts_by_property = transactions.groupBy("property_id").count()
    districts = checkpoint(
        get_deals_with_district(
            counts_by_property, properties, extract_district_lenient("address")
        )
        .groupBy("district")
        .agg(F.expr("sum(count) AS deal_count"))
    )
    top_districts = districts.frame.orderBy(F.desc("deal_count"), "district").take(top)
    example_districts = districts.frame.orderBy("district").take(examples)
    return districts.frame.withColumns(
        {
            "district_count": F.lit(districts.rows).cast("bigint"),
            "is_top": F.col("district").isin([row.district for row in top_districts]),
            "is_example": F.col("district").isin(
                [row.district for row in example_districts]
            ),
        }
    )
